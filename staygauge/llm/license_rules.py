"""Sentence patterns for licence detection, and the rules that map them to licences.

Sentence patterns are regular expressions over normalised text: lowercased, with each run of
non-alphanumeric characters replaced by one space, and "licence" spelled "license". Licence
names are SPDX identifiers where available.
"""

from typing import NamedTuple

# Keyword prefilter: only sentences containing one of these are matched against the patterns.
CUES = (
    "licen|copyright|©|rights|permission|distribut|released|provided|warrant|domain|creative"
    "|cc by|cc-by|cc0|gpl|bsd|endorse|advertising"
).split("|")

_VERSION = "(?:version |ver |v ?)?"
_GNU_VERSION = (
    "(?: [al]?gpl)?(?: as published by the free software foundation)?(?: either)? ?"
    + _VERSION
)
_GRANT = "(?:under|license|identifier) (?:the )?"
_CC_BY = "(?:cc by|creative commons attribution|creativecommons org licenses by)"
_NC = "(?:nc|non ?commercial)"
_ND = "(?:nd|no ?deriv[a-z]*)"
_SA = "(?:sa|share ?alike)"
_GPL = "(?:general public license|gpl)"
_AGPL = "(?:affero general public license|agpl)"
_LGPL = "(?:(?:lesser|library) general public license|lgpl)"

# Maps sentence ids to patterns. Order matters: earlier patterns consume the text they match.
SENTENCES = {
    "DENIAL": "(?:not|never|no longer) (?:be )?(?:licensed|released|available|distributed) under.*",
    "OR_LATER": "or (?:at your option )?(?:any )?later(?: version)?",
    "AGPL_3": f"{_AGPL}{_GNU_VERSION}3",
    "AGPL": _AGPL,
    "LGPL_3": f"{_LGPL}{_GNU_VERSION}3",
    "LGPL_2_1": f"{_LGPL}{_GNU_VERSION}2 1",
    "LGPL": _LGPL,
    "GPL_3": f"{_GPL}{_GNU_VERSION}3",
    "GPL_2": f"{_GPL}{_GNU_VERSION}2",
    "GPL": _GPL,
    "APACHE_2": f"apache (?:software )?(?:license )?{_VERSION}2(?: 0)?",
    "MPL_2": f"(?:mozilla public license|mpl) {_VERSION}2 0",
    "EPL_2": f"(?:eclipse public license|epl) {_VERSION}2 0",
    "BSL_1": f"(?:boost software license|bsl) {_VERSION}1 0",
    "MIT_NAME": f"mit licensed?|{_GRANT}mit",
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": "the above copyright notice and this permission notice shall be included",
    "ISC_NAME": f"isc license|{_GRANT}isc",
    "ISC_GRANT": "permission to use copy modify and (?:or )?distribute this software for any"
    " purpose with or without fee",
    "BSD_3_NAME": "bsd 3 clause|3 clause bsd|(?:new|revised) bsd license",
    "BSD_2_NAME": "bsd 2 clause|2 clause bsd|simplified bsd license",
    "BSD_GRANT": "redistribution and use in source and binary forms",
    "BSD_SOURCE": "redistributions of source code must retain",
    "BSD_BINARY": "redistributions in binary form must reproduce",
    "BSD_ADVERTISING": "all advertising materials mentioning features or use of this software",
    "BSD_ENDORSEMENT": "to endorse or promote products derived from this software",
    "CC_BY_NC_ND": f"{_CC_BY} {_NC} {_ND}",
    "CC_BY_NC_SA": f"{_CC_BY} {_NC} {_SA}",
    "CC_BY_NC": f"{_CC_BY} {_NC}",
    "CC_BY_ND": f"{_CC_BY} {_ND}",
    "CC_BY_SA": f"{_CC_BY} {_SA}",
    "CC_BY": _CC_BY,
    "CC_4": "(?<=(?:BY|NC|ND|SA) )(?:license )?4 0",
    "CC_3": "(?<=(?:BY|NC|ND|SA) )(?:license )?3 0",
    "CC_ZERO": "cc0|creative commons zero",
    "UNLICENSE": "free and unencumbered software released into the public domain"
    f"|{_GRANT}unlicense",
    "PUBLIC_DOMAIN": "(?:is|are|placed|released|dedicated) (?:in|into|to) the public domain",
    "NO_WARRANTY": "provided (?:by [a-z ]{1,60} )?as is|without (?:any )?warrant(?:y|ies)",
    "RIGHTS_RESERVED": "all rights reserved",
    "COPYRIGHT": "copyright (?:c )?[0-9]{4}",
    "OTHER_GRANT": "licensed under(?= (?:[a-z0-9]+ )*+$)|spdx license identifier(?= [a-z0-9])"
    "|(?:released|distributed|available) under(?: [a-z0-9]+){1,8} license",
}

# Ordered from least to most restrictive.
CATEGORIES = (
    "public domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)


class Rule(NamedTuple):
    """A licence and the regular expression over sentence ids that detects it."""

    license: str
    category: str
    sequence: str
    last_resort: bool = False


def _gnu_rules(name: str, versions: dict[str, str]) -> list[Rule]:
    """Build versioned GNU rules, each of which also consumes a trailing unversioned disclaimer."""
    disclaimer = f"(?: NO_WARRANTY| {name})*"
    return [
        Rule(
            f"{name}-{version}-{scope}",
            "copyleft",
            f"{sentence_id}{suffix}{disclaimer}",
        )
        for version, sentence_id in versions.items()
        for scope, suffix in (("or-later", " OR_LATER"), ("only", ""))
    ]


def _creative_commons_rules(name: str, category: str) -> list[Rule]:
    return [
        Rule(name + version, category, name.replace("-", "_") + suffix)
        for version, suffix in (("-4.0", " CC_4"), ("-3.0", " CC_3"), ("", ""))
    ]


_BSD = "BSD_GRANT BSD_SOURCE BSD_BINARY"

# Rules consume their matches in order. A last_resort rule applies only if no earlier rule matched.
RULES = (
    Rule("BSD-4-Clause", "permissive", f"{_BSD} BSD_ADVERTISING BSD_ENDORSEMENT"),
    Rule("BSD-3-Clause", "permissive", f"{_BSD} BSD_ENDORSEMENT|BSD_3_NAME"),
    Rule("BSD-2-Clause", "permissive", f"{_BSD}|BSD_2_NAME"),
    Rule("MIT", "permissive", "MIT_GRANT MIT_NOTICE|MIT_NAME"),
    Rule("MIT-0", "permissive", "MIT_GRANT NO_WARRANTY"),
    Rule("ISC", "permissive", "ISC_GRANT|ISC_NAME"),
    Rule("Apache-2.0", "permissive", "APACHE_2"),
    Rule("BSL-1.0", "permissive", "BSL_1"),
    Rule("MPL-2.0", "copyleft", "MPL_2"),
    Rule("EPL-2.0", "copyleft", "EPL_2"),
    *_gnu_rules("AGPL", {"3.0": "AGPL_3"}),
    *_gnu_rules("LGPL", {"3.0": "LGPL_3", "2.1": "LGPL_2_1"}),
    *_gnu_rules("GPL", {"3.0": "GPL_3", "2.0": "GPL_2"}),
    Rule("AGPL", "copyleft", "AGPL"),
    Rule("LGPL", "copyleft", "LGPL"),
    Rule("GPL", "copyleft", "GPL"),
    *_creative_commons_rules("CC-BY-NC-ND", "restricted"),
    *_creative_commons_rules("CC-BY-NC-SA", "restricted"),
    *_creative_commons_rules("CC-BY-NC", "restricted"),
    *_creative_commons_rules("CC-BY-ND", "restricted"),
    *_creative_commons_rules("CC-BY-SA", "copyleft"),
    *_creative_commons_rules("CC-BY", "permissive"),
    Rule("CC0-1.0", "public domain", "CC_ZERO"),
    Rule("Unlicense", "public domain", "UNLICENSE"),
    Rule("Public-Domain", "public domain", "PUBLIC_DOMAIN", last_resort=True),
    Rule("Unknown", "unknown", "OTHER_GRANT|MIT_GRANT|BSD_GRANT", last_resort=True),
    Rule("All-Rights-Reserved", "proprietary", "RIGHTS_RESERVED", last_resort=True),
)
