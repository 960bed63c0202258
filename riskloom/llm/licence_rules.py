"""Sentence patterns and matching rules for detecting public licences and notices."""

from typing import NamedTuple

# Prefilter: every known sentence contains one of these when lowercased. Other texts are not split.
LICENCE_KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "redistribut",
    "warrant",
    "domain",
    "creative",
    "cc0",
    "cc by",
    "cc-by",
    "gpl",
)

_GRANT_PATTERN = (
    r"(?:(?<!not )(?:licensed|released|distributed|published|available|provided|covered|governed"
    r"|modify it) (?:under|by)|(?<=^ )license|spdx license identifier)(?: the terms of)?"
    r"(?: the| an?)?"
)
_CREATIVE_COMMONS_PATTERN = rf"{_GRANT_PATTERN} (?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_ND = "(?:nd|no ?deriv(?:s|atives))"
_SA = "(?:sa|share ?alike)"
_GPL_PATTERN = r"(?:gnu )?(?:general public license|gpl(?:v\d)?)"
_GPL_VERSION_PATTERN = (
    r"(?:(?:general public license|gpl)(?: \w+){0,9}? (?:version |v ?)|[al]?gpl ?v?)"
)

# Maps sentence ids to whole-word patterns. Patterns match normalised text: lowercased, with the
# American spelling of "license" and each run of non-alphanumeric characters replaced by a space.
SENTENCE_PATTERNS = {
    "all_rights": "all rights reserved",
    "apache_2": rf"{_GRANT_PATTERN} apache(?: software)?(?: license)?(?: version)? v?2",
    "apache_foundation": "licenses this file to you under the apache license version 2 0",
    "mit": rf"{_GRANT_PATTERN} mit(?: style)?(?: license|(?= $)|(?<=identifier mit))",
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice .*shall be included",
    "isc_permission": "permission to use copy modify and(?: or)? distribute this software for any",
    "as_is": "software is provided .{0,60}as is .*warrant(?:y|ies)",
    "bsd_permission": "redistribution and use in source and binary forms",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_endorse": "to endorse or promote products derived from this software .*permission",
    "bsd_2": rf"{_GRANT_PATTERN} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd_3": rf"{_GRANT_PATTERN} (?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "isc": rf"{_GRANT_PATTERN} isc",
    "mpl_2": rf"(?:{_GRANT_PATTERN}|subject to the terms of the) (?:mozilla public license|mpl)(?: \w+)? 2",
    "agpl": rf"{_GRANT_PATTERN} (?:gnu )?(?:affero general public license|agpl(?:v\d)?)",
    "lgpl": rf"{_GRANT_PATTERN} (?:gnu )?(?:(?:lesser|library) general public license|lgpl(?:v\d)?)",
    "gpl": rf"{_GRANT_PATTERN} {_GPL_PATTERN}",
    "gnu_version_2": rf"{_GPL_VERSION_PATTERN}2(?! 1 )",
    "gnu_version_2_1": rf"{_GPL_VERSION_PATTERN}2 1",
    "gnu_version_3": rf"{_GPL_VERSION_PATTERN}3",
    "or_later": r"(?<=(?:license|gpl).{0,80})or(?: at your option)?(?: any)? later",
    "cc_by": rf"{_CREATIVE_COMMONS_PATTERN}(?! (?:{_NC}|{_ND}|{_SA}) )",
    "cc_by_sa": rf"{_CREATIVE_COMMONS_PATTERN} {_SA}",
    "cc_by_nd": rf"{_CREATIVE_COMMONS_PATTERN} {_ND}",
    "cc_by_nc": rf"{_CREATIVE_COMMONS_PATTERN} {_NC}(?! (?:{_ND}|{_SA}) )",
    "cc_by_nc_sa": rf"{_CREATIVE_COMMONS_PATTERN} {_NC} {_SA}",
    "cc_by_nc_nd": rf"{_CREATIVE_COMMONS_PATTERN} {_NC} {_ND}",
    "cc_version_3": r"(?:cc by|commons attribution)(?: [a-z]+){0,5} 3 0",
    "cc_version_4": r"(?:cc by|commons attribution)(?: [a-z]+){0,5} 4 0",
    "cc_zero": rf"{_GRANT_PATTERN} (?:cc0|creative commons (?:zero|cc0))",
    "unlicense": f"unencumbered software released into the public domain|{_GRANT_PATTERN} unlicense",
    "public_domain": "(?<!not )(?:dedicated to|released into|placed in) the public domain",
}

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)


class LicenceRule(NamedTuple):
    """A rule that matches when its sentence ids occur in order. ``?`` marks an optional id."""

    licence: str
    category: str
    sentences: str


def _build_gnu_rules(family: str, category: str, *versions: str) -> list[LicenceRule]:
    rules = []
    for version in versions:
        sentences = f"{family.lower()} gnu_version_{version.removesuffix('.0').replace('.', '_')}"
        rules.append(
            LicenceRule(
                f"{family}-{version}-or-later", category, f"{sentences} or_later"
            )
        )
        rules.append(LicenceRule(f"{family}-{version}-only", category, sentences))
    return [*rules, LicenceRule(family, category, family.lower())]


def _build_creative_commons_rules(family: str, category: str) -> list[LicenceRule]:
    grant_id = family.lower().replace("-", "_")
    versioned_rules = [
        LicenceRule(f"{family}-{n}.0", category, f"{grant_id} cc_version_{n}")
        for n in (4, 3)
    ]
    return [*versioned_rules, LicenceRule(family, category, grant_id)]


_BSD_SENTENCES = "all_rights? bsd_permission bsd_source bsd_binary"

# Rules are applied in this order, and each consumes the sentences it matches.
RULES = (
    LicenceRule("BSD-3-Clause", "permissive", f"{_BSD_SENTENCES} bsd_endorse as_is?"),
    LicenceRule("BSD-2-Clause", "permissive", f"{_BSD_SENTENCES} as_is?"),
    LicenceRule("MIT", "permissive", "all_rights? mit_permission mit_notice as_is?"),
    LicenceRule("MIT-0", "permissive", "mit_permission as_is"),
    LicenceRule("ISC", "permissive", "isc_permission as_is"),
    LicenceRule("Apache-2.0", "permissive", "apache_foundation"),
    LicenceRule("Apache-2.0", "permissive", "apache_2"),
    LicenceRule("BSD-3-Clause", "permissive", "bsd_3"),
    LicenceRule("BSD-2-Clause", "permissive", "bsd_2"),
    LicenceRule("MIT", "permissive", "mit"),
    LicenceRule("ISC", "permissive", "isc"),
    LicenceRule("MPL-2.0", "weak_copyleft", "mpl_2"),
    *_build_gnu_rules("AGPL", "copyleft", "3.0"),
    *_build_gnu_rules("LGPL", "weak_copyleft", "3.0", "2.1", "2.0"),
    *_build_gnu_rules("GPL", "copyleft", "3.0", "2.0"),
    *_build_creative_commons_rules("CC-BY-NC-ND", "non_commercial"),
    *_build_creative_commons_rules("CC-BY-NC-SA", "non_commercial"),
    *_build_creative_commons_rules("CC-BY-NC", "non_commercial"),
    *_build_creative_commons_rules("CC-BY-ND", "no_derivatives"),
    *_build_creative_commons_rules("CC-BY-SA", "copyleft"),
    *_build_creative_commons_rules("CC-BY", "permissive"),
    LicenceRule("CC0-1.0", "public_domain", "cc_zero"),
    LicenceRule("Unlicense", "public_domain", "unlicense public_domain?"),
    LicenceRule("Public-Domain", "public_domain", "public_domain"),
    LicenceRule("All-Rights-Reserved", "proprietary", "all_rights"),
)
