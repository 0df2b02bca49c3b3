"""Sentence patterns for common license notices, and rules mapping their sequences to licenses.

Patterns are matched against normalised sentences: lowercase words and version numbers separated by
single spaces, with "licence" spelled "license" and no "version" or "v" before a number.
"""

from typing import NamedTuple

# Prefilter: every known sentence contains a keyword, so texts and sentences with none are skipped.
KEYWORDS = """
    acknowledgement apache attribution bsd cc-by cc0 commons copyright endorse gpl licen mpl
    permission permitted public redistribut released reserved warrant
""".split() + ["cc by"]

_GRANT = (
    r"(?<!not )(?:licensed|released|distributed|published|available|provided|governed|modify it)"
    r" (?:under|by) (?:the terms of )?(?:the |an? )?"
)
_SPDX_TAG = "spdx license identifier "


def _license_pattern(name_pattern: str) -> str:
    return f"(?:{_GRANT}|{_SPDX_TAG}|^ license )(?:{name_pattern})"


def _creative_commons_pattern(short_suffix: str, long_suffix: str) -> str:
    extra_modifier = " (?:nc|nd|sa|non ?commercial|no ?deriv\\w*|share ?alike) "
    return _license_pattern(
        f"(?:cc by{short_suffix}|creative commons attribution{long_suffix})(?!{extra_modifier})"
    )


_GPL = "(?:gnu )?(?:general public license|gpl)"
_NC = " non ?commercial"
_ND = r" no ?deriv\w*"
_SA = " share ?alike"

SENTENCE_PATTERNS = {
    "Copyright": r"copyright (?:c )?[0-9]{4}",
    "AllRightsReserved": "all rights reserved",
    "PublicDomain": r"(?:released|dedicated|placed|is) (?:in|into|to) the public domain",
    "MitName": _license_pattern("mit"),
    "MitPermission": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitCondition": "copyright notice and this permission notice shall be included in all copies",
    "IscName": _license_pattern("isc"),
    "IscPermission": "permission to use copy modify and (?:or )?distribute this software for any",
    "AsIs": "is provided (?:by .{1,80} )?as is",
    "Bsd2Name": _license_pattern("bsd 2 clause|2 clause bsd|simplified bsd"),
    "Bsd3Name": _license_pattern("bsd 3 clause|3 clause bsd|new bsd"),
    "BsdPermission": "redistribution and use in source and binary forms",
    "BsdSource": "redistributions of source code must retain",
    "BsdBinary": "redistributions in binary form must reproduce",
    "BsdAdvertising": "advertising materials .{1,80} must display the following acknowledgement",
    "BsdEndorsement": "be used to endorse or promote products",
    "Apache2Name": _license_pattern(r"apache (?:software )?(?:license )?2(?:\.0)?"),
    "Mpl2Name": r"subject to the terms of the mozilla public license 2\.0|"
    + _license_pattern(r"(?:mozilla public license|mpl) 2(?:\.0)?"),
    "GplName": _license_pattern(_GPL),
    "LgplName": _license_pattern(
        "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)"
    ),
    "AgplName": _license_pattern("(?:gnu )?(?:affero general public license|agpl)"),
    "GnuVersion2": r"(?:general public license|[al]?gpl|either|foundation) 2(?:\.0)?",
    "GnuVersion21": r"(?:general public license|lgpl|either|foundation) 2\.1",
    "GnuVersion3": r"(?:general public license|[al]?gpl|either|foundation) 3(?:\.0)?",
    "OrLater": "any later version|or later",
    "CcZeroName": _license_pattern("cc0|creative commons zero"),
    "CcByName": _creative_commons_pattern("", ""),
    "CcBySaName": _creative_commons_pattern(" sa", _SA),
    "CcByNdName": _creative_commons_pattern(" nd", _ND),
    "CcByNcName": _creative_commons_pattern(" nc", _NC),
    "CcByNcSaName": _creative_commons_pattern(" nc sa", _NC + _SA),
    "CcByNcNdName": _creative_commons_pattern(" nc nd", _NC + _ND),
    "UnlicenseName": "free and unencumbered software|" + _license_pattern("unlicense"),
}


class LicenseRule(NamedTuple):
    """Maps consecutive sentence ids to a license, named by its SPDX identifier if it has one."""

    license: str
    category: str
    sentences: str


def _gnu_rules(
    family: str, name_id: str, versions: dict[str, str]
) -> list[LicenseRule]:
    return [
        LicenseRule(
            f"{family}-{version}-{scope}", "copyleft", f"{name_id} {version_id}{suffix}"
        )
        for scope, suffix in (("or-later", " OrLater"), ("only", ""))
        for version, version_id in versions.items()
    ] + [LicenseRule(family, "copyleft", name_id)]


# A match consumes its sentences, so longer rules must precede the shorter rules they contain.
RULES = (
    LicenseRule(
        "BSD-4-Clause", "permissive", "BsdPermission BsdSource BsdBinary BsdAdvertising"
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "BsdPermission BsdSource BsdBinary BsdEndorsement"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "BsdPermission BsdSource BsdBinary"),
    LicenseRule("BSD-3-Clause", "permissive", "Bsd3Name"),
    LicenseRule("BSD-2-Clause", "permissive", "Bsd2Name"),
    LicenseRule("MIT", "permissive", "MitPermission MitCondition"),
    LicenseRule("MIT-0", "permissive", "MitPermission AsIs"),
    LicenseRule("MIT", "permissive", "MitName"),
    LicenseRule("ISC", "permissive", "IscPermission AsIs"),
    LicenseRule("ISC", "permissive", "IscName"),
    LicenseRule("Apache-2.0", "permissive", "Apache2Name"),
    LicenseRule("MPL-2.0", "copyleft", "Mpl2Name"),
    *_gnu_rules("AGPL", "AgplName", {"3.0": "GnuVersion3"}),
    *_gnu_rules("LGPL", "LgplName", {"2.1": "GnuVersion21", "3.0": "GnuVersion3"}),
    *_gnu_rules("GPL", "GplName", {"2.0": "GnuVersion2", "3.0": "GnuVersion3"}),
    LicenseRule("CC-BY", "permissive", "CcByName"),
    LicenseRule("CC-BY-SA", "copyleft", "CcBySaName"),
    LicenseRule("CC-BY-ND", "restricted", "CcByNdName"),
    LicenseRule("CC-BY-NC", "restricted", "CcByNcName"),
    LicenseRule("CC-BY-NC-SA", "restricted", "CcByNcSaName"),
    LicenseRule("CC-BY-NC-ND", "restricted", "CcByNcNdName"),
    LicenseRule("CC0-1.0", "public_domain", "CcZeroName"),
    LicenseRule("Unlicense", "public_domain", "UnlicenseName PublicDomain"),
    LicenseRule("Unlicense", "public_domain", "UnlicenseName"),
    LicenseRule("Public-Domain", "public_domain", "PublicDomain"),
)
# Open licenses also say "all rights reserved", so this applies only if no other rule matches.
FALLBACK_RULE = LicenseRule("All-Rights-Reserved", "proprietary", "AllRightsReserved")
# Ordered from most to least restrictive.
CATEGORIES = ("proprietary", "restricted", "copyleft", "permissive", "public_domain")
