"""Patterns and rules for the licence scanner: licence names, notice sentences, and the rules that combine them.

Sentence patterns match normalised text: lowercased, "license" spelt with an s, and all punctuation except the dots in
version numbers replaced with single spaces.
"""

from __future__ import annotations

# From least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")

# Prefilter: every known sentence contains one of these keywords, even before normalisation.
LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "©",
    "reserved",
    "domain",
    "permission",
    "distribut",
    "software",
    "acknowledg",
    "altered",
    "under",
    "subject",
    "governed",
    "gnu",
    "liab",
    "terms and",
    "there is to it",
    "lgpl",
    "library",
    "exhibit",
    "cc0",
)
# An unrecognised sentence still counts as legal wording if it matches this pattern.
LEGAL_WORD = "licens|copyright|may not be (?:reproduced|copied|distributed|sold)|written (?:permission|consent)"
# Wording that restricts a licence, regardless of the sentence it appears in.
RESTRICTION = (
    "commons clause|non ?commercial (?:use|purpose)|not for (?:commercial|resale|redistribution)"
    "|(?:no|not be used for) commercial (?:use|purpose)|commercial use is (?:prohibited|forbidden|not)"
    "|(?:personal|research|academic|educational|evaluation|internal) (?:use|purposes) only"
)


def _named_licenses() -> dict[str, tuple[str, str]]:
    """Map each SPDX identifier to (category, name pattern). Versioned names precede unversioned ones."""
    licenses = {
        "CC0-1.0": ("public-domain", "cc0|cc zero|creative commons (?:zero|cc0)"),
        "Unlicense": ("public-domain", "unlicense"),
        "MIT-0": ("permissive", "mit 0|mit no attribution"),
        "MIT": ("permissive", "mit(?! 0| no attribution)|expat"),
        "ISC": ("permissive", "isc"),
        "Zlib": ("permissive", "zlib"),
        "BSL-1.0": ("permissive", r"boost software|bsl 1\.0"),
        "BSD-2-Clause": ("permissive", "bsd 2 clause|2 clause bsd|simplified bsd"),
        "BSD-3-Clause": (
            "permissive",
            "bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd",
        ),
        "Apache-2.0": ("permissive", "apache(?: software)?" + _version_pattern("2.0")),
        "MPL-1.1": ("copyleft", "(?:mozilla public|mpl)" + _version_pattern("1.1")),
        "MPL-2.0": ("copyleft", "(?:mozilla public|mpl)" + _version_pattern("2.0")),
        "EPL-1.0": ("copyleft", "(?:eclipse public|epl)" + _version_pattern("1.0")),
        "EPL-2.0": ("copyleft", "(?:eclipse public|epl)" + _version_pattern("2.0")),
    }
    families = {
        "GPL": ("copyleft", "(?:gnu )?(?:general public|gpl)", ("2.0", "3.0")),
        "LGPL": (
            "copyleft",
            "(?:gnu )?(?:(?:lesser|library) general public|lgpl)",
            ("2.0", "2.1", "3.0"),
        ),
        "AGPL": ("copyleft", "(?:gnu )?(?:affero general public|agpl)", ("3.0",)),
        "GFDL": ("copyleft", "(?:gnu )?(?:free documentation|gfdl)", ("1.2", "1.3")),
    }
    cc_terms = {
        "NC": " (?:nc|non ?commercial)",
        "SA": " (?:sa|share ?alike)",
        "ND": " (?:nd|no ?deriv(?:ative)?s)",
    }
    for modifiers in ((), ("SA",), ("ND",), ("NC",), ("NC", "SA"), ("NC", "ND")):
        category = {(): "permissive", ("SA",): "copyleft"}.get(modifiers, "restricted")
        pattern = f"(?:cc|creative commons) (?:by|attribution){''.join(map(cc_terms.get, modifiers))}"
        families["-".join(("CC-BY", *modifiers))] = (
            category,
            rf"{pattern}(?!(?:{'|'.join(cc_terms.values())})\b)",
            ("2.0", "3.0", "4.0"),
        )
    for family, (category, pattern, versions) in families.items():
        licenses.update(
            {
                f"{family}-{version}": (category, pattern + _version_pattern(version))
                for version in versions
            }
        )
        licenses[family] = (
            category,
            f"{pattern}(?!{'|'.join(map(_version_pattern, versions))})",
        )
    return licenses


def _version_pattern(number: str) -> str:
    digits = number.replace(".0", "(?:.0)?").replace(".", r"\.")
    publisher = "(?: as published by the free software foundation)?(?: either)?"
    return rf"(?: license)?{publisher} ?(?:version |v ?)?{digits}(?![.\d])"


_NAMED_LICENSES = _named_licenses()
_GRANT = (
    "(?:(?:licensed|released|distributed|published|available|provided|offered|modify (?:it|this document)"
    "|licenses this file)(?: to you)? under|(?:subject to|governed by)(?=.{1,120}licens)"
    "|spdx license identifier|^license)"
    "(?: the terms(?: and conditions)? of)?(?: either)?(?: the| an?)?"
    # Also match the second licence in "under the A or B".
    r"(?:(?: [\w.]+){1,5} (?:or|and)(?: the)?)?"
)
NEGATION = r"\b(?:not|never|no longer|isn t|cannot)(?: be| been| yet)? (?:\w+ under|subject to|governed by)\b"

# Titles of the full licence texts, and the closing phrases of those texts or their appendices.
_TITLES = {
    "Apache-2.0": r"apache license version 2\.0 january 2004",
    "CC0-1.0": r"^cc0 1\.0 universal$",
    "MPL-1.1": r"^mozilla public license version 1\.1",
    "MPL-2.0": r"^mozilla public license version 2\.0",
    "GPL-2.0": "gnu general public license version 2 june 1991",
    "GPL-3.0": "gnu general public license version 3 29 june 2007",
    "LGPL-2.0": "gnu library general public license version 2 june 1991",
    "LGPL-2.1": r"gnu lesser general public license version 2\.1 february 1999",
    "LGPL-3.0": "gnu lesser general public license version 3 29 june 2007",
    "AGPL-3.0": "gnu affero general public license version 3 19 november 2007",
    "GFDL-1.2": r"gnu free documentation license version 1\.2 november 2002",
    "GFDL-1.3": r"gnu free documentation license version 1\.3 3 november 2008",
}
_ENDINGS = (
    "end of terms and conditions",
    "accepting any such warranty or additional liability",
    "limitations under the license",
    "with respect to this cc0 or use of the work",
    "original code source code for your modifications",
    "incompatible with secondary licenses as defined by the mozilla public license",
    "public license instead of this license",
    "why not lgpl",
    "that s all there is to it",
    "choose that version for the library",
    "how to apply and follow the gnu agpl",
    "to permit their use in free software",
)
_PERMISSIVE_NAME_PATTERN = "|".join(
    name for category, name in _NAMED_LICENSES.values() if category in CATEGORIES[:2]
)

# Maps each sentence id to the pattern that recognises it.
SENTENCES = {
    "Copyright": r"copyright(?: c| copyright)? \d{4}|^copyright (?:c|copyright)",
    "Heading": f"^(?:(?:the |license )?(?:{_PERMISSIVE_NAME_PATTERN}|bsd)(?: license)?(?: mit)?|license)(?=$| copyright)",
    "SeeFile": "^see (?:the )?(?:file )?license(?: txt| md)?(?: file)? for (?:more )?(?:details|information)$",
    "NoLiability": "in no event (?:shall|will) .{1,120} be (?:held )?liable",
    "AllRightsReserved": "all rights reserved",
    "PublicDomain": "(?:released into|dedicated to|placed in|is in) the public domain",
    "AsIs": "software is provided(?: by .{1,80})? as is",
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "above copyright notice and this permission notice .{0,40}shall be included in all copies",
    "IscGrant": "permission to use copy modify and(?: or)? distribute this software for any purpose",
    "IscNotice": "provided that the above copyright notice and this permission notice appear in all copies",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software must display",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "ZlibGrant": "permission is granted to anyone to use this software for any purpose",
    "ZlibOrigin": "origin of this software must not be misrepresented",
    "ZlibCredit": "an acknowledge?ment in the product documentation would be appreciated",
    "ZlibAltered": "altered source versions must be plainly marked as such",
    "ZlibNotice": "this notice may not be removed or altered from any source distribution",
    "Unencumbered": "free and unencumbered software",
    "ApacheUse": "you may not use this file except in compliance with the license",
    "ApacheCopy": "you may obtain a copy of the license at",
    "ApacheUrl": r"^https? www apache org licenses license 2\.0$",
    "ApacheAsIs": "distributed under the license is distributed on an as is basis",
    "ApacheSee": "see the license for the specific language governing permissions",
    "GnuLater": r"(?<=\d |license )or(?: at your option)?(?: any)? later",
    "GnuAsIs": "distributed in the hope that it will be useful but without any warranty",
    "GnuSee": "see the gnu .{0,30}license for more details",
    "GnuCopy": "you should have received a copy of the gnu",
    "GnuUrl": "^(?:if not )?see https? www gnu org licenses$",
    "MplCopy": "if a copy of the mpl was not distributed with this file",
    **{
        f"Under:{spdx}": f"{_GRANT} (?:{name})"
        for spdx, (_, name) in _NAMED_LICENSES.items()
    },
    **{f"@{spdx}": title for spdx, title in _TITLES.items()},
    "TextEnd": "|".join(_ENDINGS),
}

# A sentence that grants a licence by name must match in full: it may contain only these words and phrases.
_NEUTRAL_WORDS = """
    a an and any are article as at available book by can code conditions content dedicated distributed document
    documentation either file files form free governed has been hereby identifier international is it its later library
    license licensed licenses material may modify of offered option or package page program project provided
    published redistribute released software source spdx subject terms text the these this to under unported v version
    work you your
"""
_NEUTRAL_PHRASES = ("PublicDomain", "Unencumbered", "ApacheUse")
GRANT_PART = "|".join(
    [
        *(name for _, name in _NAMED_LICENSES.values()),
        *map(SENTENCES.get, _NEUTRAL_PHRASES),
        "free software foundation",
        *_NEUTRAL_WORDS.split(),
        r"\d[\d.]*",
        r"(?<=\d )only",
    ]
)
# Sentences that may appear anywhere alongside a licence without changing its terms.
BOILERPLATE_SENTENCES = (
    "Copyright Heading SeeFile AsIs NoLiability TextEnd "
    "ApacheUse ApacheCopy ApacheUrl ApacheAsIs ApacheSee GnuAsIs GnuSee GnuCopy GnuUrl MplCopy"
).split()

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# (licence, category, ordered sentence ids). If two rules match at the same position, the first takes precedence.
RULES = (
    (
        "BSD-4-Clause",
        "permissive",
        "BsdGrant BsdSource BsdBinary BsdAdvertising BsdEndorsement AsIs",
    ),
    ("BSD-3-Clause", "permissive", "BsdGrant BsdSource BsdBinary BsdEndorsement AsIs"),
    ("BSD-2-Clause", "permissive", "BsdGrant BsdSource BsdBinary AsIs"),
    ("MIT", "permissive", "MitGrant MitNotice AsIs"),
    ("MIT-0", "permissive", "MitGrant AsIs"),
    ("ISC", "permissive", "IscGrant IscNotice AsIs"),
    ("0BSD", "permissive", "IscGrant AsIs"),
    ("Zlib", "permissive", "ZlibGrant ZlibOrigin ZlibCredit ZlibAltered ZlibNotice"),
    ("Unlicense", "public-domain", "Unencumbered PublicDomain"),
    *(
        (f"{spdx}-or-later", "copyleft", f"Under:{spdx} GnuLater")
        for spdx in _NAMED_LICENSES
        if "GPL-" in spdx
    ),
    *(
        (spdx, category, f"Under:{spdx}")
        for spdx, (category, _) in _NAMED_LICENSES.items()
    ),
    *((spdx, _NAMED_LICENSES[spdx][0], f"Text:{spdx}") for spdx in _TITLES),
    ("LicenseRef-Public-Domain", "public-domain", "PublicDomain"),
)
