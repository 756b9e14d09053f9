"""Patterns for known licence sentences, and rules that map sentence sequences to licences.

Sentence patterns apply to normalised text: lower case, single spaces in place of punctuation, and
"licence" spelt "license". Their wording comes from the licence texts and their standard notices.
"""

import itertools
from typing import NamedTuple

# Case-insensitive prefilter: a text with no match is not about a licence.
LEGAL_STEMS = (
    r"advertising|cc\W*by|cc0|commercial|commons|copyright|domain|endorse|licen[cs]|permission"
    r"|redistribut|reserved|under\b|warrant"
)
# If a text matches EXPLICIT_LEGAL_STEMS, sentences matching OBLIGATION_STEMS are also considered.
EXPLICIT_LEGAL_STEMS = "copyright|licen[cs]|permission is|redistribut"
OBLIGATION_STEMS = (
    r"conditions|forbid|legal|must|never|not\b|only|permitted|prohibit|require|shall"
)
# Ordered from least to most restrictive.
CATEGORIES = (
    "none",
    "public_domain",
    "permissive",
    "unknown",
    "copyleft",
    "restricted",
    "proprietary",
)

_GRANT_VERBS = (
    "(?:available|covered|distributed|governed|licensed|modify it|provided|published|released"
    "|shared|this file to you) (?:by|under)|subject to the terms"
    "|(?:copied|copy|modified|modify|offered|(?:re)?distributed?|(?:re)?used?|share)"
    r" (?:(?:it|them|th(?:e|ese|is)(?: \w+){1,2}) )?(?:only )?under"
)
_FILLER = "(?:(?:a|an|and conditions|either|of|terms|the) ){0,7}+"
# The "and" in "Common Development and Distribution License" does not indicate dual licensing.
_DUAL_LICENSE_PREFIX = r"(?:\w+ ){1,7}(?:(?<!common development )and|or)"
# The grant wording that precedes a licence name, or the second name in a dual licence.
_GRANT = rf"(?:{_GRANT_VERBS}|license identifier|^license) (?:{_DUAL_LICENSE_PREFIX} )??{_FILLER}"
_NEGATION = (
    r"(?:cannot|neither|never|no longer|no part|none|nothing|(?<=n )t|(?<!if )(?<!or )not)"
    r"(?! limited| only| otherwise)"
)
_SAME_CLAUSE = r"(?: (?!(?:and is|but|however|instead|it is|rather)\b)\w++)"

_CC_TERMS = {
    "NC": "nc|non ?commercial",
    "ND": "nd|no ?deriv[a-z]*",
    "SA": "sa|share ?alike",
}
_CC_CATEGORIES = {
    "CC-BY-NC-ND": "restricted",
    "CC-BY-NC-SA": "restricted",
    "CC-BY-NC": "restricted",
    "CC-BY-ND": "restricted",
    "CC-BY-SA": "copyleft",
    "CC-BY": "permissive",
}
_GNU_NAMES = {
    "AGPL": "affero general public license|agpl",
    "GFDL": "free documentation license|g?fdl",
    "GPL": "general public license|gpl",
    "LGPL": "lesser general public license|library general public license|lgpl",
}
_GNU_VERSIONS = {
    "AGPL": ("3.0",),
    "GFDL": ("1.1", "1.2", "1.3"),
    "GPL": ("1.0", "2.0", "3.0"),
    "LGPL": ("2.0", "2.1", "3.0"),
}
_VERSIONS = ("1.0", "1.1", "1.2", "1.3", "2.0", "2.1", "2.5", "3.0", "4.0")


def _build_cc_pattern(name: str) -> str:
    terms = "".join(f" (?:{_CC_TERMS[term]})" for term in name.split("-")[2:])
    no_further_term = f"(?! (?:{'|'.join(_CC_TERMS.values())})\\b)"
    return f"(?:cc|creative commons) (?:by|attribution){terms}{no_further_term}"


# Patterns for each licence's name as it appears in a grant.
_LICENSE_NAME_PATTERNS = {
    "apache": "apache",
    "artistic": r"artistic(?= license| \d \d)",
    "boost": "boost software license|bsl 1 0",
    "bsd": "bsd(?! [234] clause)",
    "bsd-2": "bsd 2 clause|2 clause bsd|simplified bsd",
    "bsd-3": "bsd 3 clause|3 clause bsd|new bsd|modified bsd",
    "cc0": "cc0|creative commons (?:cc0|zero)",
    "cddl": "common development and distribution license|cddl",
    "eclipse": "eclipse public license|epl",
    "eupl": "european union public license|eupl",
    "isc": "isc",
    "mit": "mit",
    "mozilla": "mozilla public license|mpl",
    "odbl": "(?:open data commons )?open database license|odbl",
    "ofl": "(?:sil )?(?:open font license|ofl)",
    "unlicense": "unlicense",
    "zlib": "zlib",
    **{name.lower(): _build_cc_pattern(name) for name in _CC_CATEGORIES},
    **{
        name.lower(): rf"(?:version \d (?:\d )?of the )?(?:gnu )?(?:{aliases})(?:v?\d)?"
        for name, aliases in _GNU_NAMES.items()
    },
}
_UNKNOWN_NAME_LOOKAHEAD = rf"(?!(?:{'|'.join(_LICENSE_NAME_PATTERNS.values())}|its|later|license|same|such|that|this)\b)"
_GENERIC_NAME_PATTERN = r"(?:(?!(?:and|or|the|under) )\w+ ){1,5}license"
_LICENSE_NAME_LOOKAHEAD = rf"(?={_SAME_CLAUSE}{{0,12}}? (?:{'|'.join(_LICENSE_NAME_PATTERNS.values())}|license)\b)"
# A negated grant, up to the end of its clause. Replaced with NEGATED_GRANT_TOKEN before matching.
NEGATED_GRANT_PATTERN = (
    rf"\b{_NEGATION}(?:(?! (?:{_GRANT_VERBS}|in the public|{_NEGATION})\b){_SAME_CLAUSE})*+"
    rf" (?:(?:{_GRANT_VERBS}){_LICENSE_NAME_LOOKAHEAD}|in the public domain){_SAME_CLAUSE}*+"
)
NEGATED_GRANT_TOKEN = "denied_grant"
# Patterns that identify a licence without the usual grant wording, such as its title.
_ALTERNATE_GRANT_PATTERNS = {
    "apache": "^apache license",
    "artistic": r"^(?:the )?artistic license(?=(?: \d \d)?$)",
    "eclipse": "^eclipse public license",
    "mit": "^(?:the )?mit license(?: mit)?(?:$| copyright)",
    "mozilla": "^mozilla public license",
    "cc0": "^cc0 1 0 universal",
    "unlicense": "this is free and unencumbered software",
    **{
        name.lower(): rf"^gnu (?:{aliases})(?= version \d)"
        for name, aliases in _GNU_NAMES.items()
    },
    **{
        name.lower(): rf"(?<!under )(?<!the )(?=cc){_build_cc_pattern(name)}(?= \d \d$)"
        for name in _CC_CATEGORIES
    },
}


def _build_grant_pattern(name: str) -> str:
    return "|".join(
        filter(
            None,
            [
                f"{_GRANT}(?:{_LICENSE_NAME_PATTERNS[name]})",
                _ALTERNATE_GRANT_PATTERNS.get(name),
            ],
        )
    )


def _build_version_pattern(version: str) -> str:
    """Build a regex for a version, only after a licence name or as in "version N of the license"."""
    major, minor = version.split(".")
    digits = rf"{major}(?: 0|(?! \d\b))" if minor == "0" else f"{major} {minor}"
    name_pattern = (
        "apache|artistic|attribution|by|cddl|either|epl|eupl|foundation|g?fdl|[al]?gpl|license|mpl"
        "|odbl|ofl"
    )
    after_name = (
        rf"(?:{name_pattern}|{'|'.join(_CC_TERMS.values())}) ?(?:version |v ?)?{digits}"
    )
    return rf"{after_name}|version {digits}(?= of the (?:gnu|license|[al]?gpl))"


_PROHIBITION_PATTERN = "cannot|may not|must not|never|not (?:allowed|permitted|to be)|shall not|no right to"
SENTENCE_PATTERNS = {
    "all-rights-reserved": "all rights reserved",
    "any-purpose": "permission to use copy modify and (?:or )?distribute this software for any"
    " purpose with or without fee",
    "as-is": r"(?:software|work) is provided (?:\w+ ){0,12}as is|on an as is basis",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-binary": "redistributions in binary form must reproduce the (?:above )?copyright",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "bsd-preamble": "redistribution and use in source and binary forms with or without",
    "bsd-source": "redistributions of source code must retain the (?:above )?copyright",
    "compliance": r"not use (?:\w+ ){1,3}except in compliance with",
    "denial": NEGATED_GRANT_TOKEN,
    "later-versions": "any later version|or later",
    "mit-notice": r"copyright notice and this permission notice (?:\w+ ){0,4}shall be included",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "isc-notice": "copyright notice and this permission notice appear in all copies",
    "no-liability": "in no event (?:shall|will)",
    "public-domain": r"(?<!not )(?:dedicated|placed|released|this \w+ is) (?:in|into|to) the"
    " public domain",
    "restriction": "(?<! or )(?<! and )(?:non ?|no |not for )commercial (?:purposes?|uses?)"
    "|(?:academic|educational|evaluation|personal|research) (?:purposes?|use) only|commons clause"
    rf"|(?:{_PROHIBITION_PATTERN}) (?:to )?(?:be )?(?:(?:re)?(?:distributed?|sell|sold)|used? (?:\w+ ){{0,6}}"
    r"(?:commercial\w*|military|production|profit|purposes?|without (?:\w+ ){0,3}permission))"
    r"|(?:commercial (?:purposes?|use)|redistribution|use of th(?:e|is) (?:code|software|work))"
    r" (?:\w+ ){0,8}(?:forbidden|not allowed|not permitted|prohibited)",
    "zlib-altered": "altered source versions must be plainly marked",
    "zlib-credit": "would be appreciated but is not required",
    "zlib-notice": "this notice may not be removed or altered",
    "zlib-origin": "origin of this software must not be misrepresented",
    "zlib-permission": "permission is granted to anyone to use this software for any purpose",
    # Sentences that mark the start and end of a long licence's full text.
    "terms-begin": "permitted to copy and distribute verbatim copies of this license document"
    "|^terms and conditions for use reproduction and distribution$"
    "|means each individual or legal entity that creates contributes to"
    "|commercial use means distribution or otherwise making"
    "|to state the conditions under which a package may be copied",
    "terms-end": "^end of terms and conditions$",
    "appendix-end": "(?:lesser|library) general public license instead of this license"
    "|limitations under the license|with respect to this cc0 or use of the work"
    "|hereby disclaims all copyright interest|you to choose that version for the library"
    "|with secondary licenses as defined by|how to apply and follow the gnu"
    "|to permit their use in free software|this package is provided as is and without",
    "unknown-grant": rf"{_GRANT}{_UNKNOWN_NAME_LOOKAHEAD}{_GENERIC_NAME_PATTERN}"
    rf"|(?:licensed under|license identifier(?: {_DUAL_LICENSE_PREFIX})?) {_FILLER}"
    rf"{_UNKNOWN_NAME_LOOKAHEAD}\w+|^{_FILLER}{_UNKNOWN_NAME_LOOKAHEAD}{_GENERIC_NAME_PATTERN}(?= (?:version |v)?\d \d$)",
    **{name: _build_grant_pattern(name) for name in _LICENSE_NAME_PATTERNS},
    **{f"v{version}": _build_version_pattern(version) for version in _VERSIONS},
}
# A sentence that matches none of the above is an unknown clause if it imposes an obligation.
UNKNOWN_CLAUSE_PATTERN = (
    rf"\b(?:{_PROHIBITION_PATTERN}|commercial\w*|forbidden|must|only be|only use|prohibited|require[ds]?|shall"
    r"|written (?:agreement|consent|permission))\b"
)


class Rule(NamedTuple):
    """A licence and the ordered sequence of sentence identifiers that identifies it.

    Identifiers joined by ``+`` must occur in the same sentence. A trailing ``?`` makes an
    identifier optional, and ``...`` matches anything up to the next identifier in the rule.
    """

    license: str
    category: str
    sentences: str

    def pattern(self) -> str:
        """Build a regex over ``<identifier>`` markers, with full stops separating sentences."""
        parts = []
        for step, next_step in itertools.pairwise([*self.sentences.split(), None]):
            markers = "".join(
                f"<{name}>" for name in step.rstrip("?").split("+")
            ).replace(".", r"\.")
            if step == "...":
                # Stop at terms-begin so the wildcard cannot consume the next licence's text.
                parts.append(f"(?:[^<]++|<(?!{next_step}>|terms-begin>))*+")
            else:
                parts.append(
                    rf"(?:\.?{markers})?" if step.endswith("?") else rf"\.?{markers}"
                )
        return "".join(parts)


def _build_gnu_rules(family: str) -> list[Rule]:
    grant = family.lower()
    return [
        Rule(f"{family}-{version}{suffix}", "copyleft", f"{sentences}{extension}")
        for suffix, extension in (("-or-later", "+later-versions"), ("", ""))
        for version in _GNU_VERSIONS[family]
        for sentences in (f"{grant}+v{version}", f"v{version}+{grant}")
    ] + [Rule(family, "copyleft", grant)]


def _build_versioned_rules(
    name: str, category: str, grant: str, *versions: str
) -> list[Rule]:
    versioned_rules = [
        Rule(f"{name}-{version}", category, f"{grant}+v{version}")
        for version in versions
    ]
    return [*versioned_rules, Rule(name, category, grant)]


_BSD_BASE_CLAUSES = "bsd-preamble bsd-source bsd-binary"
# Licences identified by their clause sequence, where an extra clause means a different licence.
_LICENSES_BY_CLAUSES = {
    f"{_BSD_BASE_CLAUSES} bsd-advertising bsd-endorsement?": "BSD-4-Clause",
    f"{_BSD_BASE_CLAUSES} bsd-endorsement": "BSD-3-Clause",
    _BSD_BASE_CLAUSES: "BSD-2-Clause",
    "mit-permission mit-notice": "MIT",
    "mit-permission as-is": "MIT-0",
    "mit-permission": "MIT",
    "any-purpose isc-notice": "ISC",
    "any-purpose as-is": "0BSD",
    "zlib-permission zlib-origin? zlib-credit? zlib-altered? zlib-notice?": "Zlib",
}
_FULL_TEXT_LICENSES = {
    "apache+v2.0": ("Apache-2.0", "permissive"),
    "artistic": ("Artistic-1.0", "copyleft"),
    "cc0": ("CC0-1.0", "public_domain"),
    "mozilla+v1.1": ("MPL-1.1", "copyleft"),
    "mozilla+v2.0": ("MPL-2.0", "copyleft"),
    **{
        f"{family.lower()}+v{version}": (f"{family}-{version}", "copyleft")
        for family, versions in _GNU_VERSIONS.items()
        for version in versions
    },
}

# Rules consume the sentences they match, so more specific rules must come first.
RULES = (
    # Full licence texts mention other licences and many restrictions, which must be ignored.
    *(
        Rule(*license_info, f"{title} terms-begin ... {ending}")
        for title, license_info in _FULL_TEXT_LICENSES.items()
        for ending in ("appendix-end appendix-end?", "terms-end")
    ),
    *(
        rule
        for clauses, name in _LICENSES_BY_CLAUSES.items()
        for rule in (
            Rule("Restricted-Use", "restricted", f"{clauses} restriction"),
            Rule("Unknown", "unknown", f"{clauses} unknown"),
            Rule(name, "permissive", clauses),
        )
    ),
    Rule("BSD-3-Clause", "permissive", "bsd-3"),
    Rule("BSD-2-Clause", "permissive", "bsd-2"),
    Rule("BSD", "permissive", "bsd"),
    Rule("MIT", "permissive", "mit"),
    Rule("ISC", "permissive", "isc"),
    Rule("BSL-1.0", "permissive", "boost"),
    Rule("Zlib", "permissive", "zlib"),
    *_build_versioned_rules("Apache", "permissive", "apache", "2.0"),
    *_build_versioned_rules("Artistic", "copyleft", "artistic", "1.0", "2.0"),
    *_build_versioned_rules("CDDL", "copyleft", "cddl", "1.0", "1.1"),
    *_build_versioned_rules("EPL", "copyleft", "eclipse", "1.0", "2.0"),
    *_build_versioned_rules("EUPL", "copyleft", "eupl", "1.1", "1.2"),
    *_build_versioned_rules("MPL", "copyleft", "mozilla", "1.1", "2.0"),
    *_build_versioned_rules("ODbL", "copyleft", "odbl", "1.0"),
    *_build_versioned_rules("OFL", "copyleft", "ofl", "1.1"),
    *(
        rule
        for name, category in _CC_CATEGORIES.items()
        for rule in _build_versioned_rules(
            name, category, name.lower(), "2.0", "2.5", "3.0", "4.0"
        )
    ),
    *(rule for family in _GNU_NAMES for rule in _build_gnu_rules(family)),
    Rule("CC0-1.0", "public_domain", "cc0"),
    Rule("Unlicense", "public_domain", "unlicense public-domain?"),
    Rule("Public-Domain", "public_domain", "public-domain"),
    Rule("Unknown", "unknown", "unknown-grant"),
    Rule("Unknown", "unknown", "bsd-preamble"),
    Rule("Unknown", "unknown", "any-purpose"),
)
# These apply only alongside a matched licence, which they restrict or make ambiguous.
QUALIFIER_RULES = (
    Rule("Restricted-Use", "restricted", "restriction"),
    Rule("Unknown", "unknown", "denial"),
)
# Fallback used only if no other rule matches, since many open licences also reserve all rights.
ALL_RIGHTS_RESERVED_RULE = Rule(
    "All-Rights-Reserved", "proprietary", "all-rights-reserved"
)
