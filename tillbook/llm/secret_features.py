"""Feature extraction for classifying candidate secrets."""

import functools
import itertools
import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Set

from tillbook.llm.secret_candidates import KNOWN_FORMATS_PATTERN

CONTEXT_CHARS = 80

# Context keywords that suggest a value is a credential, a benign identifier or a placeholder.
SECRET_WORDS = frozenset(
    "access api apikey auth authorization bearer credential credentials key passphrase passwd"
    " password private pwd secret token".split()
)
PASSWORD_WORDS = frozenset("pass passcode passphrase passwd password pwd".split())
# Words that suggest a quoted value is a message or label rather than a passphrase.
PROSE_WORDS = frozenset(
    "a again an and are at be cannot do enter for forgot has in incorrect invalid is must new not"
    " of or please required reset the this to was wrong you your".split()
)
IDENTIFIER_WORDS = frozenset(
    "build cache checksum commit digest etag fingerprint hash id integrity md order primary public"
    " ref request revision serial sha sort trace tracking uuid version".split()
)
PLACEHOLDER_WORDS = frozenset(
    "changeme dummy example fake insert placeholder redacted replace sample todo xxxx your".split()
)
# Path keywords for three file categories: configuration, tests and docs, and generated files.
PATH_WORDS = (
    frozenset("conf config credentials deploy env prod secrets settings".split()),
    frozenset(
        "doc docs example examples fixtures readme sample spec test tests".split()
    ),
    frozenset("dist lock log map min sum svg vendor".split()),
)

_KNOWN_FORMAT_RE = re.compile(f"{KNOWN_FORMATS_PATTERN}|-----BEGIN", re.ASCII)
_NAME_PART_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CONTEXT_WORDS = 4
_NAME_CHARACTERS = frozenset(string.ascii_letters + string.digits + "_.-")
# Matches the separator between a name and its value in reversed text.
_REVERSED_SEPARATOR_RE = re.compile(
    r"""["'`]{0,3}(?:=eulav\s+["']|[ \t]+:?si[ \t]+|\[ATADC\[!<>|[\s:=>"'\]]*)"""
)
_DICTIONARY_WORD_SIZES = range(12, 3, -1)
_CHAR_CLASS_TABLE = str.maketrans(
    string.ascii_lowercase + string.ascii_uppercase + string.digits,
    "a" * 26 + "A" * 26 + "0" * 10,
)


def build_dictionary(vocabulary: Iterable[bytes]) -> frozenset[str]:
    """Build a dictionary of common words from the whole ASCII words in a tokenizer vocabulary."""
    words = (token[1:] for token in vocabulary if token.startswith(b" "))
    return frozenset(
        word.decode().lower()
        for word in words
        if word.isalpha() and len(word) in _DICTIONARY_WORD_SIZES
    )


def _extract_composition_features(value: str) -> list[float]:
    length = len(value)
    char_counts = Counter(value)
    char_classes = value.translate(_CHAR_CLASS_TABLE)
    return [
        length,
        -sum(
            count / length * math.log2(count / length) for count in char_counts.values()
        ),
        *(char_classes.count(char_class) / length for char_class in "aA0"),
        sum(char_counts[char] for char in string.hexdigits) / length,
        sum(char_counts[char] for char in "-_./") / length,
        sum(char_counts[char] for char in "<>{}[]()"),
        _KNOWN_FORMAT_RE.match(value) is not None,
    ]


def _extract_transition_features(value: str) -> list[float]:
    """Return the rates at which adjacent characters change class, repeat or increment."""
    n_pairs = max(len(value) - 1, 1)
    transitions = Counter(
        map("".join, itertools.pairwise(value.translate(_CHAR_CLASS_TABLE)))
    )
    deltas = Counter(
        ord(second) - ord(first) for first, second in itertools.pairwise(value)
    )
    return [
        1 - (transitions["aa"] + transitions["AA"] + transitions["00"]) / n_pairs,
        (transitions["a0"] + transitions["A0"] + transitions["0a"] + transitions["0A"])
        / n_pairs,
        transitions["aA"] / n_pairs,
        deltas[0] / n_pairs,
        deltas[1] / n_pairs,
    ]


def _compute_dictionary_coverage(value: str, dictionary: Set[str]) -> float:
    """Return the fraction of ``value`` covered by dictionary words, using greedy longest match."""
    covered_chars = offset = 0
    while offset < len(value):
        substrings = (
            value[offset : offset + length] for length in _DICTIONARY_WORD_SIZES
        )
        length = len(
            next((substring for substring in substrings if substring in dictionary), "")
        )
        covered_chars, offset = covered_chars + length, offset + max(length, 1)
    return covered_chars / len(value)


def _split_identifier(text: str) -> list[str]:
    return [part.lower() for part in _NAME_PART_RE.findall(text)]


def _get_keyword_distance(words: list[str], wanted: Set[str]) -> int:
    return next(
        (i for i, word in enumerate(words[:_CONTEXT_WORDS]) if word in wanted),
        _CONTEXT_WORDS,
    )


def _extract_assignment_features(
    text: str, start: int, left_context: str
) -> list[float]:
    """Extract features from the untruncated name and the separator that precede a value."""
    separator = _REVERSED_SEPARATOR_RE.match(left_context[::-1])[0]
    name_start = name_end = start - len(separator)
    while separator and name_start and text[name_start - 1] in _NAME_CHARACTERS:
        name_start -= 1
    name = text[name_start:name_end]
    name_parts = _split_identifier(name)
    name_lower = name.lower()
    return [
        not PASSWORD_WORDS.isdisjoint(name_parts) or "passw" in name_lower,
        any(word in name_lower for word in SECRET_WORDS),
        name_lower.rstrip(string.digits).endswith(tuple(SECRET_WORDS | PASSWORD_WORDS)),
        min(len(name_parts), 2),
        name.startswith("-"),
        separator.startswith(tuple("\"'`")),
        *(char in separator for char in "=:>"),
    ]


def _extract_word_features(value: str) -> list[float]:
    words = _split_identifier(value)
    return [
        value.count(" "),
        " " in value and not PROSE_WORDS.isdisjoint(words),
        not SECRET_WORDS.isdisjoint(words),
    ]


def extract_features(
    text: str, start: int, end: int, path: str, dictionary: Set[str]
) -> list[float]:
    """Return the character, word, file path and context features for ``text[start:end]``."""
    value = text[start:end]
    left_context = text[max(start - CONTEXT_CHARS, 0) : start]
    right_context = text[end : end + CONTEXT_CHARS]
    value_lower = value.lower()
    get_left_distance = functools.partial(
        _get_keyword_distance, _split_identifier(left_context.rpartition("\n")[2])[::-1]
    )
    return [
        *_extract_composition_features(value),
        *_extract_transition_features(value),
        _compute_dictionary_coverage(value_lower, dictionary),
        any(word in value_lower for word in PLACEHOLDER_WORDS),
        *(not words.isdisjoint(_split_identifier(path)) for words in PATH_WORDS),
        *map(get_left_distance, (SECRET_WORDS, IDENTIFIER_WORDS)),
        _get_keyword_distance(
            _split_identifier(right_context.partition("\n")[0]), PLACEHOLDER_WORDS
        ),
        *_extract_assignment_features(text, start, left_context),
        *_extract_word_features(value),
        left_context.endswith(":") and right_context.startswith("@"),
    ]
