"""Regex-based detection of candidate secrets in text.

The patterns do not limit the length of names or values. They run in linear time because they only
start matching at the beginning of a character run and use possessive quantifiers to avoid
backtracking.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

# Documented formats of common access keys and JSON Web Tokens (JWTs).
KNOWN_FORMATS_PATTERN = "|".join(
    (
        r"(?:AKIA|ASIA)[A-Z0-9]{16}",
        r"AIza[\w-]{30,}",
        r"eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,}",
        r"gh[oprsu]_\w{30,}",
        r"github_pat_\w{22,}",
        r"glpat-[\w-]{20,}",
        r"(?:hf|npm)_[A-Za-z0-9]{30,}",
        r"[rs]k[_-][\w-]{20,}",
        r"xox[abprs]-[\w-]{10,}",
    )
)
# A name containing one of these keywords may refer to a credential.
_KEYWORD_PATTERN = (
    "auth|credential|key|pass|passcode|passphrase|passwd|password|pwd|secret|token"
)
# Prefilter for Arrow's linear-time regex engine. A text that does not match has no candidates.
PREFILTER_PATTERN = "|".join(
    (
        rf"(?i:{_KEYWORD_PATTERN})(?:[\w.-]*[\"'\]]*[ \t]*[:=>]|[\w.-]*[\"']\s+value|s?[ \t]+is)",
        rf"[-<][\w:.-]*(?i:{_KEYWORD_PATTERN})|://|PRIVATE KEY|xox|[\w+/-]{{20}}|eyJ",
    )
)
_MIN_VALUE_LENGTH = 4


def _compile_ascii(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.ASCII)


_KEYWORD_RE = _compile_ascii(rf"(?i:{_KEYWORD_PATTERN})s?(?![a-z])")
# A quoted value ends at its closing quote. An unquoted value includes commas, semicolons and
# ampersands, unless they are trailing or followed by another key-value pair.
_VALUE_RE = _compile_ascii(
    r'''"""((?:[^"]++|"(?!""))*+)"""|'''
    r"""'''((?:[^']++|'(?!''))*+)'''|"""
    r""""((?:[^"\\\n]++|\\.)*+)"|'((?:[^'\\\n]++|\\.|'')*+)'|`([^`\n]*+)`|"""
    r"""["'`]?((?:[^\s"'`,;&]++|[,;&]++(?=[^\s"'`])(?![\w.-]++[=:]))++)"""
)
_ELEMENT_TEXT_RE = _compile_ascii(
    r"\s*+(?:<!\[CDATA\[)?((?:\s*+(?:[^\s<\]]|\](?!\]>))++)++)"
)
# Each entry is (candidate kind, pattern for the key and separator, regex for the value).
_KEY_VALUE_PATTERNS = (
    (
        "assigned",
        r"""(?<![\w.-])([\w.-]++)["'\]]*+[ \t]*+(?::=|=>|==?|:)[ \t]*+""",
        _VALUE_RE,
    ),
    ("attribute", r"""=["']([\w.-]++)["']\s++value=""", _VALUE_RE),
    ("element", r"<([\w:.-]++)[^<>]*+(?<!/)>", _ELEMENT_TEXT_RE),
    ("option", r"(?<!\S)-([\w-]++)[ \t]++(?![-=])", _VALUE_RE),
    ("stated", r"\b((?i:pass(?:code|phrase|word)))[ \t]++is:?[ \t]++", _VALUE_RE),
)
_KEY_VALUE_REGEXES = [
    (kind, _compile_ascii(pattern), value_re)
    for kind, pattern, value_re in _KEY_VALUE_PATTERNS
]
_STANDALONE_SECRET_REGEXES = {
    "private_key": _compile_ascii(
        r"(-----BEGIN (?=[A-Z ]*?PRIVATE KEY)[A-Z ]++-----"
        r"(?:(?:[^-]++|-[^-])*+-----END [A-Z ]*+-----|(?:\s*+[A-Za-z0-9+/=]{16,}+)++))"
    ),
    "url_password": _compile_ascii(r"://[^\s:/@]*+:([^\s/]{3,})@"),
    # Consume the whole run after a JWT prefix that fails to match, so it is not rescanned.
    "known_format": _compile_ascii(rf"\b(?:({KNOWN_FORMATS_PATTERN})|eyJ[\w-]*+)"),
}
_LONG_TOKEN_RE = _compile_ascii(r"(?<![\w+/-])[\w+/-]{20,}+={0,2}")


class Candidate(NamedTuple):
    """The character span of a possible secret and the kind of pattern that matched it."""

    kind: str
    start: int
    end: int


def _find_keyword_candidates(
    text: str, kind: str, key_re: re.Pattern, value_re: re.Pattern
) -> Iterator[Candidate]:
    unquoted_end = 0
    for key_match in key_re.finditer(text):
        if key_match.end() >= unquoted_end and _KEYWORD_RE.search(key_match[1]):
            if value_match := value_re.match(text, key_match.end()):
                start, end = value_match.span(value_match.lastindex)
                unquoted_end = end if end == value_match.end() else 0
                if end - start >= _MIN_VALUE_LENGTH:
                    yield Candidate(kind, start, end)


def _is_plain_word(value: str) -> bool:
    return value[1:].isalpha() and (value[1:].islower() or value[1:].isupper())


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield candidate secrets, ordered by start offset.

    Matches nested inside another candidate are skipped, except for keys in a known format and
    matches inside a quoted sentence, which are yielded as separate candidates.
    """
    candidates = [
        Candidate(kind, *match.span(1))
        for kind, pattern in _STANDALONE_SECRET_REGEXES.items()
        for match in pattern.finditer(text)
        if match[1]
    ]
    if _KEYWORD_RE.search(text):
        candidates += [
            candidate
            for rule in _KEY_VALUE_REGEXES
            for candidate in _find_keyword_candidates(text, *rule)
        ]
    token_matches = (
        match for match in _LONG_TOKEN_RE.finditer(text) if not _is_plain_word(match[0])
    )
    candidates += [Candidate("long_token", *match.span()) for match in token_matches]
    covered_end, last_span = 0, None
    for candidate in sorted(candidates, key=lambda c: (c.start, -c.end)):
        if candidate[1:] != last_span and (
            candidate.end > covered_end or candidate.kind in _STANDALONE_SECRET_REGEXES
        ):
            yield candidate
            last_span = candidate[1:]
            if (
                candidate.kind == "private_key"
                or text.find(" ", candidate.start, candidate.end) < 0
            ):
                covered_end = max(covered_end, candidate.end)
