"""Hand-written license signatures over normalised text (lower-case words, single spaces).

Each license has a keyword that every text with the license must contain and a
pattern for its name. ``FORMS`` are the ways in which notices use a name, most
telling first; every license in every form is one rule, so the order of rules
is their priority. Source headers name a license by its SPDX identifier and
license texts often give no name, so both have rules of their own.
"""

from __future__ import annotations

import re

#: Label, keyword and name pattern.
LICENSES: tuple[tuple[str, str, str], ...] = (
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public license(?: version| v)? ?3(?: 0)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public license"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public license(?: version| v)? ?2 1"),
    ("lgpl-3.0", "lesser", r"(?:gnu )?lesser general public license(?: version| v)? ?3(?: 0)?"),
    ("lgpl-2.0", "library general", r"(?:gnu )?library general public license(?: version| v)? ?2(?: 0)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license"),
    ("gpl-1.0", "general public", r"(?:gnu )?general public license(?: version| v)? ?1(?: 0)?"),
    ("gpl-2.0", "general public", r"(?:gnu )?general public license(?: version| v)? ?2(?: 0)?"),
    ("gpl-3.0", "general public", r"(?:gnu )?general public license(?: version| v)? ?3(?: 0)?"),
    ("gpl-2.0-short", "gpl", r"(?:gnu )?gpl ?v?2(?: 0)?"),
    ("gpl-3.0-short", "gpl", r"(?:gnu )?gpl ?v?3(?: 0)?"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation license(?: version)?(?: 1 [123])?"),
    ("apache-1.1", "apache", r"apache(?: software)? license(?: version)? 1 1"),
    ("apache-2.0", "apache", r"apache(?: software)?(?: license)?(?: version)? 2 0"),
    ("mit", "mit license", r"(?:the )?mit license"),
    ("mit-0", "mit no", r"mit no attribution(?: license)?"),
    ("x11", "x11", r"x11 license"),
    ("isc", "isc", r"isc license"),
    ("bsd-1-clause", "bsd", r"bsd 1 clause(?: license)?"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd)(?: license)?"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)(?: license)?"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd)(?: license)?"),
    ("0bsd", "bsd", r"(?:zero clause bsd|0bsd|bsd zero clause)(?: license)?"),
    ("bsd", "bsd", r"bsd(?: style)? license"),
    ("mpl-1.0", "mozilla", r"mozilla public license(?: version| v)? ?1 0"),
    ("mpl-1.1", "mozilla", r"mozilla public license(?: version| v)? ?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public license(?: version| v)? ?2 0"),
    ("epl-1.0", "eclipse", r"eclipse public license(?: version| v)? ?1 0"),
    ("epl-2.0", "eclipse", r"eclipse public license(?: version| v)? ?2 0"),
    ("edl-1.0", "eclipse", r"eclipse distribution license(?: version| v)? ?1 0"),
    ("cddl-1.0", "common development", r"common development and distribution license(?: version)? ?1 0"),
    ("cddl-1.1", "common development", r"common development and distribution license(?: version)? ?1 1"),
    ("cpl-1.0", "common public", r"common public license(?: version)?(?: 1 0)?"),
    ("eupl-1.2", "european union", r"european union public licen[cs]e(?: version| v)?(?: 1 2)?"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license"),
    ("artistic-1.0", "artistic", r"artistic license(?: version)? 1 0"),
    ("artistic-2.0", "artistic", r"artistic license(?: version)? 2 0"),
    ("bsl-1.0", "boost", r"boost software license(?: version)?(?: 1 0)?"),
    ("busl-1.1", "business source", r"business source license(?: version)?(?: 1 1)?"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "what the", r"do what the \w+ you want to public license"),
    ("python-2.0", "python", r"python software foundation license(?: version)?(?: 2)?"),
    ("php-3.01", "php", r"php license(?: version)?(?: 3 01)?"),
    ("ruby", "ruby", r"ruby license"),
    ("openssl", "openssl", r"openssl license"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("ofl-1.1", "open font", r"(?:sil )?open font license(?: version)?(?: 1 1)?"),
    ("odbl-1.0", "open database", r"open database license(?: v)?(?: ?1 0)?"),
    ("odc-by-1.0", "open data commons", r"open data commons attribution license(?: v)?(?: ?1 0)?"),
    ("pddl-1.0", "public domain dedication", r"public domain dedication and license(?: v)?(?: ?1 0)?"),
    ("cdla-permissive", "community data", r"community data license agreement permissive(?: \d \d)?"),
    ("cdla-sharing", "community data", r"community data license agreement sharing(?: \d \d)?"),
    ("ogl", "open government", r"open government licen[cs]e(?: v\d \d)?"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd(?: \d \d)?"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa(?: \d \d)?"),
    ("cc-by-nc", "cc by nc", r"cc by nc(?: \d \d)?"),
    ("cc-by-nd", "cc by nd", r"cc by nd(?: \d \d)?"),
    ("cc-by-sa", "cc by sa", r"cc by sa(?: \d \d)?"),
    ("cc-by-4.0", "cc by", r"cc by 4 0"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike(?: \d \d)?"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv\w+(?: \d \d)?"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial(?: \d \d)?"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike(?: \d \d)?"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv\w+(?: \d \d)?"),
    ("cc-by-any", "creative commons", r"creative commons attribution(?: \d \d)?"),
    ("proprietary", "proprietary", r"proprietary(?: and confidential)?"),
    ("public-domain", "public domain", r"public domain"),
)

#: Confidence and pattern of each way to use a name.
FORMS: tuple[tuple[float, str], ...] = (
    (1.0, r"spdx license identifier {name}"),
    (0.95, r"(?:is |are )?(?:licen[cs]ed|released|distributed|available|published) under (?:the )?"
           r"(?:terms of (?:the )?)?{name}"),
    (0.9, r"(?:subject to|governed by|see) (?:the )?(?:terms of (?:the )?)?{name}"),
    (0.7, r"{name}"),
)

#: Label and SPDX identifier, as its words follow 'SPDX-License-Identifier:'.
IDENTIFIERS: tuple[tuple[str, str], ...] = (
    *((f"{name}-{version}", f"{name} {version.replace('.', ' ')}(?: only| or later)?") for name, version in (
        ("agpl", "3.0"), ("lgpl", "2.0"), ("lgpl", "2.1"), ("lgpl", "3.0"),
        ("gpl", "1.0"), ("gpl", "2.0"), ("gpl", "3.0"))),
    ("gfdl", r"gfdl 1 [123](?: (?:no )?invariants)?(?: only| or later)?"),
    *((label, label.replace("-", " ").replace(".", " ")) for label in (
        "apache-1.1", "apache-2.0", "mit", "mit-0", "x11", "isc", "bsd-1-clause", "bsd-2-clause",
        "bsd-3-clause", "bsd-4-clause", "0bsd", "mpl-1.0", "mpl-1.1", "mpl-2.0", "epl-1.0", "epl-2.0",
        "cddl-1.0", "cddl-1.1", "cpl-1.0", "eupl-1.2", "ms-pl", "ms-rl", "artistic-1.0", "artistic-2.0",
        "bsl-1.0", "busl-1.1", "zlib", "unlicense", "wtfpl", "python-2.0", "php-3.01", "ruby", "openssl",
        "postgresql", "ofl-1.1", "odbl-1.0", "odc-by-1.0", "pddl-1.0", "cc0-1.0", "cc-by-4.0")),
    ("python-2.0", "psf 2 0"),
    ("cdla-permissive", r"cdla permissive \d 0"),
    ("cdla-sharing", "cdla sharing 1 0"),
    ("ogl", r"ogl uk \d 0"),
    *((label, label.replace("-", " ") + r" \d \d") for label in (
        "cc-by-nc-nd", "cc-by-nc-sa", "cc-by-nc", "cc-by-nd", "cc-by-sa")),
    ("cc-by-any", r"cc by [123] \d"),
)
TAG = "spdx license identifier"
_OPERAND = ("[a-z0-9]{1,12}" + r"(?: (?:\d{1,2}|clause|only|or later|by|nc|nd|sa|pl|rl))?" * 5 + " (?:or|and) ")
#: What stands between the tag and a later license of an expression such as 'MIT OR ISC';
#: written out, as Java looks back only over patterns without repeated groups.
_EARLIER = _OPERAND + f"(?:{_OPERAND})?" * 2

#: Label, keyword and pattern of sentences that tell a license text without its name.
SENTENCES: tuple[tuple[str, str, str], ...] = (
    ("bsl-1.0", "permission is hereby granted",
     "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("ofl-1.1", "permission is hereby granted",
     "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("mit", "permission is hereby granted",
     "permission is hereby granted free of charge"
     "(?! to any person (?:or organization|obtaining a copy of the) )"
     "(?: to any person obtaining a copy of this software(?: and associated documentation files)?)?"),
    ("isc", "permission to use copy modify",
     "permission to use copy modify and (?:or )?distribute this software for any purpose "
     "with or without fee is hereby granted provided"),
    ("0bsd", "permission to use copy modify",
     "permission to use copy modify and (?:or )?distribute this software for any purpose "
     "with or without fee is hereby granted(?! provided )"),
    ("bsd", "redistribution and use in source",
     "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "neither the name",
     "neither the names? of (?:[^ ]+ ){1,20}?may be used to endorse or promote products"),
    ("bsd-4-clause", "all advertising materials",
     "all advertising materials mentioning features or use of this software must display"),
)

#: Phrases that are always reported, whatever else covers them.
BASE_PHRASES: tuple[tuple[str, str], ...] = (
    ("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

#: A word-aligned pattern, its keyword, label and confidence; ordered by priority.
RULES: tuple[tuple[str, str, str, float], ...] = (
    *((f"(?<= )(?:{TAG} |(?={name} )(?<= {TAG} {_EARLIER})){name}(?= )", TAG, label, 1.0)
      for label, name in IDENTIFIERS),
    *((f"(?<= ){sentence}(?= )", keyword, label, 0.95) for label, keyword, sentence in SENTENCES),
    *((f"(?<= ){form.format(name=name)}(?= )", keyword, label, confidence)
      for confidence, form in FORMS for label, keyword, name in LICENSES))

#: A text without any of these matches no rule. Most names hold "licen" outside their
#: optional parts, as the SPDX tag does; the others are found by their keyword.
GATE: tuple[str, ...] = tuple(sorted(
    {"licen" if "licen" in re.sub(r"\(\?:[^()]*\)\?", "", name) else keyword
     for _, keyword, name in LICENSES} | {phrase for phrase, _ in BASE_PHRASES}
    | {keyword for _, keyword, _ in SENTENCES}))
