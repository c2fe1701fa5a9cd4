"""Signature rules for licence notices: which wordings name which licence.

Each licence has a keyword that must occur, a wording of its name and its short identifier, both as lower-case words with
one space between them. Every licence is combined with the ways in which notices refer to one, most telling first.
"""

from __future__ import annotations

from itertools import product

#: label, keyword, wordings of the name, short identifier
LICENCES = [
    ("agpl-3", "agpl|affero|agplv3", r"(?:gnu )?(?:affero general public license|agpl)(?:(?: (?:version )?| ?v)3(?: 0)?)?", r"agpl 3 0"),
    ("apache-1.1", "apache", r"apache (?:software )?license (?:version )?1 1", r"apache 1 1"),
    ("apache-2", "apache", r"apache (?:software )?license(?: (?:version )?2(?: 0)?)?", r"apache 2 0"),
    ("artistic-2", "artistic", r"artistic license(?: (?:version )?2(?: 0)?)?", r"artistic 2 0"),
    ("bsd-2", "bsd|simplified", r"(?:(?:2 clause|simplified|freebsd) bsd|bsd 2 clause) license", r"bsd 2 clause"),
    ("bsd-3", "bsd|revised", r"(?:(?:3 clause|new|revised|modified) bsd|bsd 3 clause) license", r"bsd 3 clause"),
    ("bsd", "bsd", r"bsd license", r"bsd 4 clause"),
    ("bsl-1", "boost|bsl", r"boost software license(?: (?:version )?1 0)?", r"bsl 1 0"),
    ("bsl-1.1", "business|busl", r"business source license(?: (?:version )?1 1)?", r"busl 1 1"),
    ("cc-by", "cc|commons", r"(?:cc by|creative commons attribution)(?: [1-4] [05])?", r"cc by [1-4] [05]"),
    ("cc-by-nc", "nc|commons", r"(?:cc by nc|creative commons attribution non ?commercial)(?: [1-4] [05])?",
     r"cc by nc [1-4] [05]"),
    ("cc-by-nc-nd", "nd|no|noderivatives|noderivs", r"(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv\w+)"
     r"(?: [1-4] [05])?", r"cc by nc nd [1-4] [05]"),
    ("cc-by-nc-sa", "sa|sharealike|share", r"(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)"
     r"(?: [1-4] [05])?", r"cc by nc sa [1-4] [05]"),
    ("cc-by-nd", "nd|no|noderivatives|noderivs", r"(?:cc by nd|creative commons attribution no ?deriv\w+)(?: [1-4] [05])?",
     r"cc by nd [1-4] [05]"),
    ("cc-by-sa", "sa|sharealike|share", r"(?:cc by sa|creative commons attribution share ?alike)(?: [1-4] [05])?",
     r"cc by sa [1-4] [05]"),
    ("cc0", "cc0|dedication|zero", r"(?:cc0|creative commons zero|public domain dedication)(?: 1 0)?", r"cc0 1 0"),
    ("cddl-1", "cddl|distribution", r"(?:common development and distribution license|cddl)(?: (?:version )?1 0)?", r"cddl 1 0"),
    ("ecl-2", "educational|ecl", r"educational community license(?: (?:version )?2 0)?", r"ecl 2 0"),
    ("epl-1", "eclipse|epl", r"eclipse public license (?:version |v )?1 0", r"epl 1 0"),
    ("epl-2", "eclipse|epl", r"eclipse public license(?: (?:version |v )?2 0)?", r"epl 2 0"),
    ("eupl-1.2", "eupl|european", r"(?:european union public licen[cs]e|eupl)(?: (?:version |v )?1 2)?", r"eupl 1 2"),
    ("gfdl", "documentation|gfdl", r"(?:gnu )?free documentation license(?: (?:version )?1 [1-3])?", r"gfdl 1 [1-3]"),
    ("gpl-2", "gpl|general|gplv2", r"(?:gnu )?(?:general public license|gpl)(?: (?:version )?| ?v)2(?: 0)?", r"gpl 2 0"),
    ("gpl-3", "gpl|general|gplv3", r"(?:gnu )?(?:general public license|gpl)(?: (?:version )?| ?v)3(?: 0)?", r"gpl 3 0"),
    ("gpl", "gpl|general", r"(?:gnu general public license|gnu gpl)", r"gpl 1 0"),
    ("isc", "isc", r"isc license", r"isc"),
    ("lgpl-2.1", "lgpl|lesser|library|lgplv2", r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)(?: (?:version )?| ?v)2(?: [01])?",
     r"lgpl 2 [01]"),
    ("lgpl-3", "lgpl|lesser|lgplv3", r"(?:gnu )?(?:lesser general public license|lgpl)(?:(?: (?:version )?| ?v)3(?: 0)?)?", r"lgpl 3 0"),
    ("llama", "llama|llama2|llama3", r"llama(?: ?\d)? community license(?: agreement)?", r"llama\d?"),
    ("mit", "mit", r"mit license", r"mit"),
    ("mpl-1.1", "mozilla|mpl", r"mozilla public license (?:version )?1 1", r"mpl 1 1"),
    ("mpl-2", "mozilla|mpl", r"(?:mozilla public license|mpl)(?: (?:version )?2(?: 0)?)?", r"mpl 2 0"),
    ("ms-pl", "microsoft|ms", r"microsoft public license", r"ms pl"),
    ("odbl-1", "odbl|database", r"(?:open (?:data commons open )?database license|odbl)(?: (?:version )?1 0)?", r"odbl 1 0"),
    ("odc-by", "data|odc", r"open data commons attribution license(?: (?:version )?1 0)?", r"odc by 1 0"),
    ("ofl-1.1", "font|ofl", r"(?:sil )?open font license(?: (?:version )?1 1)?", r"ofl 1 1"),
    ("openrail", "rail|openrail", r"(?:creativeml )?open ?rail(?: m)? license", r"openrail"),
    ("osl-3", "open|osl", r"open software license(?: (?:version )?3 0)?", r"osl 3 0"),
    ("php-3", "php", r"php license(?: (?:version )?3 01?)?", r"php 3 01?"),
    ("postgresql", "postgresql", r"postgresql license", r"postgresql"),
    ("psf-2", "python|psf", r"python (?:software foundation )?license(?: (?:version )?2(?: 0)?)?", r"(?:psf|python) 2 0"),
    ("ruby", "ruby", r"ruby license", r"ruby"),
    ("sspl-1", "sspl|server", r"(?:server side public license|sspl)(?: (?:version )?1)?", r"sspl 1 0"),
    ("unlicense", "unlicense", r"(?:the )?unlicense", r"unlicense"),
    ("upl-1", "universal|upl", r"universal permissive license(?: (?:version )?1 0)?", r"upl 1 0"),
    ("wtfpl", "wtfpl|want", r"(?:do what the fuck you want to public license|wtfpl)", r"wtfpl"),
    ("x11", "x11", r"x11 license", r"x11"),
    ("zlib", "zlib", r"zlib license", r"zlib"),
    ("zpl-2.1", "zope|zpl", r"zope public license(?: (?:version )?2 1)?", r"zpl 2 1"),
]

#: tier (a lower one outranks), how sure such a notice is, what stands around the name; {id} and {name} are filled in
NOTICES = [
    (1, 1.0, r"spdx license identifier {id}"),
    (1, 0.95, r"(?:opensource org|creativecommons org|gnu org|spdx org) licenses (?:{id}|{name})"),
    (2, 0.95, r"(?:licensed|released|distributed|published|available|provided) under (?:the )?(?:terms of )?(?:the )?{name}"),
    (2, 0.9, r"(?:subject to|governed by|covered by|according to) (?:the )?(?:terms of )?(?:the )?{name}"),
    (2, 0.9, r"(?:licensed|released|distributed) under (?:the )?(?:terms of )?(?:the )?{id}"),
    (3, 0.6, r"{name}"),
]

#: Sentences of the licences themselves: label, keyword, wording. They tell a licence that a text holds without naming it.
LICENCE_TEXTS = [
    ("mit", "permission", r"permission is hereby granted free of charge(?: to any person obtaining a copy of this software)?"),
    ("isc", "permission", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3", "endorse", r"may be used to endorse or promote products derived from this software"),
    ("gpl-2", "general", r"gnu general public license as published by the free software foundation either version 2"),
    ("gpl-3", "general", r"gnu general public license as published by the free software foundation either version 3"),
    ("lgpl-2.1", "lesser", r"gnu lesser general public license as published by the free software foundation either version 2 1"),
    ("agpl-3", "affero", r"gnu affero general public license as published by the free software foundation either version 3"),
    ("apache-2", "apache", r"you may not use this file except in compliance with the license you may obtain a copy of the license at"
     r" https? www apache org licenses license 2 0"),
    ("mpl-2", "mozilla", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
]

#: Phrases that always count, whatever else is found around them.
FIXED_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

RULES = [
    {"tier": 0, "label": label, "keyword": phrase.split()[0], "pattern": phrase, "score": 1.0}
    for phrase, label in FIXED_PHRASES.items()
] + [
    {"tier": 1, "label": label, "keyword": keyword, "pattern": text, "score": 0.95} for label, keyword, text in LICENCE_TEXTS
] + [
    {"tier": tier, "label": label, "keyword": keyword, "score": score,
     "pattern": notice.replace("{id}", short).replace("{name}", name).replace("license", "licen[cs]e")}
    for (tier, score, notice), (label, keyword, name, short) in product(NOTICES, LICENCES)
]
