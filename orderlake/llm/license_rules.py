"""Signature rules for licence statements.

Rules match text in lower case whose words are separated by single blanks, so "CC BY-NC 4.0"
reads "cc by nc 4 0". Each rule has a keyword that any text it matches contains. Rules are in
order of priority: declared identifiers, licence texts, grants, then names alone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    priority: int
    label: str
    keyword: str
    pattern: str


# Confidence of a detection by priority, first to last.
CONFIDENCE = (1.0, 0.95, 0.9, 0.6)

# Whatever a rule matches contains at least one of these.
GATE_WORDS = (
    "licen", "apache", "bsd", "cc0", "cc by", "creative commons", "public domain", "rights reserved", "permission",
    "redistribution", "endorse", "advertising", "machine executable", "origin of this software", "reserved font", "waive",
    # Grants may name a licence by its identifier alone.
    "released under", "distributed under", "available under", "published under", "provided under", "covered under",
    "released by", "distributed by", "available by", "published by", "provided by", "covered by",
)

# Label, keyword, name as written out, declared identifier.
NAMES = [
    ("mit", "mit", r"mit(?: x11)? licen[cs]e", r"mit"),
    ("x11", "x11", r"x11 licen[cs]e", r"x11"),
    ("apache-2", "apache", r"apache(?: software)?(?: licen[cs]e)?(?: version| v)? ?2(?: 0)?", r"apache 2 0"),
    ("apache-1", "apache", r"apache(?: software)? licen[cs]e(?: version| v)? ?1(?: [01])?", r"apache 1 [01]"),
    ("agpl-3", "affero", r"gnu affero general public licen[cs]e(?: version| v)?(?: 3)?", r"agpl 3 0(?: only| or later)?"),
    ("lgpl-3", "lesser", r"gnu lesser general public licen[cs]e(?: version| v) ?3", r"lgpl 3 0(?: only| or later)?"),
    ("lgpl-2", "gnu", r"gnu (?:lesser|library) general public licen[cs]e(?: version| v) ?2(?: [01])?", r"lgpl 2 [01](?: only| or later)?"),
    ("lgpl", "gnu", r"gnu (?:lesser|library) general public licen[cs]e", r"lgpl"),
    ("gpl-3", "general public", r"(?:gnu )?general public licen[cs]e(?: gpl)?(?: version| v) ?3", r"gpl 3 0(?: only| or later)?"),
    ("gpl-2", "general public", r"(?:gnu )?general public licen[cs]e(?: gpl)?(?: version| v) ?2", r"gpl 2 0(?: only| or later)?"),
    ("gpl", "general public", r"(?:gnu )?general public licen[cs]e", r"gpl"),
    ("gfdl", "documentation", r"gnu free documentation licen[cs]e", r"gfdl 1 [123](?: only| or later)?"),
    ("mpl-2", "mozilla", r"mozilla public licen[cs]e(?: version| v)? ?2(?: 0)?", r"mpl 2 0"),
    ("mpl-1", "mozilla", r"mozilla public licen[cs]e(?: version| v)? ?1(?: [01])?", r"mpl 1 [01]"),
    ("epl-2", "eclipse", r"eclipse public licen[cs]e(?: version| v)? ?2(?: 0)?", r"epl 2 0"),
    ("epl-1", "eclipse", r"eclipse public licen[cs]e(?: version| v)? ?1(?: 0)?", r"epl 1 0"),
    ("cddl", "common development", r"common development and distribution licen[cs]e", r"cddl 1 [01]"),
    ("bsd-2", "bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: licen[cs]e)?", r"bsd 2 clause"),
    ("bsd-2", "freebsd", r"freebsd licen[cs]e", r"bsd 2 clause freebsd"),
    ("bsd-3", "bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)(?: licen[cs]e)?", r"bsd 3 clause"),
    ("bsd-4", "bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[cs]e)?", r"bsd 4 clause"),
    ("isc", "isc", r"isc licen[cs]e", r"isc"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e", r"zlib"),
    ("boost", "boost", r"boost software licen[cs]e", r"bsl 1 0"),
    ("unlicense", "unlicense", r"the unlicense", r"unlicense"),
    ("wtfpl", "want to public", r"do what the fuck you want to public licen[cs]e", r"wtfpl"),
    ("artistic-2", "artistic", r"artistic licen[cs]e(?: version| v)? ?2(?: 0)?", r"artistic 2 0"),
    ("ofl", "open font", r"(?:sil )?open font licen[cs]e", r"ofl 1 [01]"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e", r"postgresql"),
    ("psf-2", "python software", r"python software foundation licen[cs]e", r"(?:psf|python) 2 0"),
    ("php-3", "php", r"php licen[cs]e", r"php 3 0[1]?"),
    ("openssl", "openssl", r"openssl licen[cs]e", r"openssl"),
    ("eupl", "european union", r"european union public licen[cs]e", r"eupl 1 [012]"),
    ("osl-3", "open software", r"open software licen[cs]e", r"osl 3 0"),
    ("ms-pl", "microsoft", r"microsoft public licen[cs]e", r"ms pl"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[cs]e", r"ms rl"),
    ("odbl", "database", r"open (?:data commons open )?database licen[cs]e", r"odbl 1 0"),
    ("odc-by", "data commons", r"open data commons attribution licen[cs]e", r"odc by 1 0"),
    ("pddl", "public domain", r"(?:open data commons )?public domain dedication and licen[cs]e", r"pddl 1 0"),
    ("cc0", "cc0", r"cc0(?: 1 0)?", r"cc0 1 0"),
    ("cc-by-nc-nd", "nd", r"cc by nc nd(?: \d \d)?", r"cc by nc nd \d \d"),
    ("cc-by-nc-sa", "sa", r"cc by nc sa(?: \d \d)?", r"cc by nc sa \d \d"),
    ("cc-by-nc", "nc", r"cc by nc(?: \d \d)?", r"cc by nc \d \d"),
    ("cc-by-nd", "nd", r"cc by nd(?: \d \d)?", r"cc by nd \d \d"),
    ("cc-by-sa", "sa", r"cc by sa(?: \d \d)?", r"cc by sa \d \d"),
    ("cc-by", "cc by", r"cc by(?: \d \d)?", r"cc by \d \d"),
]

# Label, keyword and a sentence that only this licence's own text or notice has.
TEXTS = [
    ("mit", "free of charge", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "with or without fee", r"permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd-2", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3", "endorse", r"neither the name of .{1,120} may be used to endorse or promote products"),
    ("bsd-4", "advertising", r"all advertising materials mentioning features or use of this software must display"),
    ("apache-2", "apache", r"you may not use this file except in compliance with the licen[cs]e .{0,80}apache org licenses licen[cs]e 2 0"),
    ("gpl-3", "version 3", r"general public licen[cs]e as published by the free software foundation either version 3"),
    ("gpl-2", "version 2", r"general public licen[cs]e as published by the free software foundation either version 2"),
    ("mpl-2", "mozilla", r"this source code form is subject to the terms of the mozilla public licen[cs]e v 2 0"),
    ("boost", "machine executable", r"solely in the form of machine executable object code generated by a source language processor"),
    ("zlib", "origin of this software", r"the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("cc0", "waive", r"waive all copyright and related or neighbou?ring rights"),
    ("cc0", "creative commons", r"creative commons (?:cc0|zero)"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike"),
    ("cc-by", "creative commons", r"creative commons attribution"),
    ("ofl", "reserved font", r"no modified version of the font software may use the reserved font name"),
    ("public-domain", "public domain", r"(?:released|dedicated|placed) (?:in|into|to) the public domain"),
    ("all-rights-reserved", "rights reserved", r"all rights reserved"),
]

GRANT = (
    r"(?:licen[cs]ed|released|distributed|available|published|provided|redistributed|covered)"
    r" (?:under|by)(?: the)?(?: terms of)?(?: the)?(?: gnu)? "
)
# "By" also names publishers and institutes, so only "under" makes a bare identifier a grant.
GRANT_UNDER = GRANT.replace("(?:under|by)", "under")


def _fixed_part(pattern: str) -> str:
    """The longest part of a pattern without choices, which every match contains."""
    return max(re.split(r"\(.*?\)\??|\[.*?\]\??|\\d", pattern), key=len).strip()


def signature_rules() -> list[Rule]:
    """All rules, each name in several forms: identifier, grants by name and by identifier, and name alone."""
    rules = []
    for label, keyword, name, identifier in NAMES:
        rules += [
            Rule(0, label, "spdx", rf"spdx licen[cs]e identifier {identifier}"),
            Rule(2, label, keyword, rf"{GRANT}{name}"),
            Rule(2, label, _fixed_part(identifier), rf"{GRANT_UNDER}{identifier}(?: licen[cs]e)?"),
            Rule(2, label, _fixed_part(identifier), rf"{GRANT}{identifier} licen[cs]e"),
            Rule(3, label, keyword, name),
        ]
    return rules + [Rule(1, *text) for text in TEXTS]
