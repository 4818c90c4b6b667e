"""Recognising licences by their sentences.

Known licence sentences have identifiers.  A document's sentences are
normalised and looked up, which turns the document into a short sequence of
identifiers.  A licence rule is an ordered sequence of identifiers; it holds if
they occur in that order, whatever stands between them.

A sentence that puts something under a licence by name ("this project is
licensed under ...", an SPDX line) has an identifier for each licence it names.

Everything is a column expression; no Python runs on executors.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstar.tables import read_table

#: Known sentences, normalised: lower case, words and numbers only.
SENTENCES = {
    "apache-named": "licensed under the apache license version 2 0",
    "apache-named-quoted": "licensed under the apache license version 2 0 the license",
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at http www apache org licenses license 2 0",
    "apache-copy-https": "you may obtain a copy of the license at https www apache org licenses license 2 0",
    "apache-as-is": "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "apache-limits": "see the license for the specific language governing permissions and limitations under the license",
    "mit-named": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-as-is": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "gpl3-named": "this work is licensed under the gnu general public license version 3",
    "gpl3-licensed": "licensed under the gnu general public license version 3",
    "gpl3-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl2-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl-hope": "this program is distributed in the hope that it will be useful but without any warranty",
    "gpl-see": "see the gnu general public license for more details",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "cc-by-nc-4-named": "licensed under cc by nc 4 0",
    "cc-by-4-named": "licensed under cc by 4 0",
    "cc-by-sa-4-named": "licensed under cc by sa 4 0",
    "cc-by-4-work": "this work is licensed under a creative commons attribution 4 0 international license",
    "spdx-apache": "spdx license identifier apache 2 0",
    "spdx-mit": "spdx license identifier mit",
    "spdx-gpl3": "spdx license identifier gpl 3 0 only",
    "spdx-bsd3": "spdx license identifier bsd 3 clause",
    "all-rights": "all rights reserved",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "unlicense-free": "this is free and unencumbered software released into the public domain",
    "zlib-as-is": "this software is provided as is without any express or implied warranty",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license the software to use reproduce display distribute execute and transmit the software and to prepare derivative works of the software and to permit third parties to whom the software is furnished to do so all subject to the following",
    "gpl3-title": "gnu general public license version 3 29 june 2007",
    "gpl2-title": "gnu general public license version 2 june 1991",
    "lgpl3-title": "gnu lesser general public license version 3 29 june 2007",
    "lgpl21-title": "gnu lesser general public license version 2 1 february 1999",
    "agpl3-title": "gnu affero general public license version 3 19 november 2007",
    "apache-title": "apache license version 2 0 january 2004 http www apache org licenses",
    "mpl2-title": "mozilla public license version 2 0",
}
PROPRIETARY = "Proprietary"
#: Licence and the identifiers that establish it, in order.
RULES = (
    ("Apache-2.0", ("apache-named",)),
    ("Apache-2.0", ("apache-named-quoted", "apache-comply")),
    ("Apache-2.0", ("apache-comply", "apache-as-is", "apache-limits")),
    ("Apache-2.0", ("spdx-apache",)),
    ("MIT", ("mit-named",)),
    ("MIT", ("mit-licensed",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("spdx-mit",)),
    ("GPL-3.0", ("gpl3-named",)),
    ("GPL-3.0", ("gpl3-licensed",)),
    ("GPL-3.0", ("gpl3-free", "gpl-hope", "gpl-see")),
    ("GPL-3.0", ("spdx-gpl3",)),
    ("GPL-2.0", ("gpl2-free", "gpl-hope", "gpl-see")),
    ("BSD", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD", ("spdx-bsd3",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-named",)),
    ("CC-BY-4.0", ("cc-by-4-named",)),
    ("CC-BY-4.0", ("cc-by-4-work",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-named",)),
    (PROPRIETARY, ("all-rights",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("0BSD", ("0bsd-grant",)),
    ("Unlicense", ("unlicense-free",)),
    ("Zlib", ("zlib-as-is", "zlib-grant")),
    ("BSL-1.0", ("boost-grant",)),
    ("GPL-3.0", ("gpl3-title",)),
    ("GPL-2.0", ("gpl2-title",)),
    ("LGPL-3.0", ("lgpl3-title",)),
    ("LGPL-2.1", ("lgpl21-title",)),
    ("AGPL-3.0", ("agpl3-title",)),
    ("Apache-2.0", ("apache-title",)),
    ("MPL-2.0", ("mpl2-title",)),
)
#: Licences with versions: what they are called (without the words in ``FILLERS``) and the versions.
#: A name without a version stands for the family.
FAMILIES = {
    "Apache": (("apache", "apache software", "asl"), ("1.1", "2.0")),
    "GPL": (("gnu general public", "gnu gpl", "gpl", "general public", "gnu general public gpl"), ("1.0", "2.0", "3.0")),
    "LGPL": (("gnu lesser general public", "gnu library general public", "gnu lgpl", "lgpl", "lesser general public", "gnu lesser general public lgpl"), ("2.0", "2.1", "3.0")),
    "AGPL": (("gnu affero general public", "gnu agpl", "agpl", "affero general public", "gnu affero general public agpl"), ("1.0", "3.0")),
    "MPL": (("mozilla public", "mpl", "mozilla public mpl"), ("1.0", "1.1", "2.0")),
    "EPL": (("eclipse public", "epl"), ("1.0", "2.0")),
    "EUPL": (("european union public", "eupl"), ("1.1", "1.2")),
    "CDDL": (("common development and distribution", "cddl"), ("1.0", "1.1")),
    "OFL": (("sil open font", "open font", "ofl"), ("1.0", "1.1")),
    "Artistic": (("artistic",), ("1.0", "2.0")),
    "BSL": (("boost software", "boost", "bsl"), ("1.0",)),
    "CC0": (("cc0", "creative commons zero", "creative commons cc0", "cc0 universal"), ("1.0",)),
}
CC_TERMS = {"BY": "attribution", "SA": "sharealike", "NC": "noncommercial", "ND": "noderivatives"}
for _kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    _short, _long = _kind.lower().replace("-", " "), " ".join(CC_TERMS[term] for term in _kind.split("-"))
    FAMILIES[f"CC-{_kind}"] = ((f"cc {_short}", f"creative commons {_short}", f"creative commons {_long}"), ("1.0", "2.0", "2.5", "3.0", "4.0"))
#: Licences without versions.
SINGLE = {
    "MIT": ("mit", "expat", "mit x11", "mit expat"),
    "BSD": ("bsd", "bsd 2 clause", "bsd 3 clause", "bsd 4 clause", "2 clause bsd", "3 clause bsd", "4 clause bsd", "new bsd", "modified bsd", "simplified bsd", "bsd style"),
    "0BSD": ("0bsd", "bsd zero clause", "zero clause bsd"),
    "ISC": ("isc",),
    "Unlicense": ("unlicense",),
    "Zlib": ("zlib", "zlib libpng"),
    "WTFPL": ("wtfpl", "do what the fuck you want to public"),
}


def _names() -> dict[str, str]:
    """Licence by name."""
    names = {name: licence for licence, known in SINGLE.items() for name in known}
    for family, (known, versions) in FAMILIES.items():
        for name in known:
            names[name] = family
            for version in versions:
                names[f"{name} {version.replace('.', ' ')}"] = names[f"{name} {version.removesuffix('.0')}"] = f"{family}-{version}"
    return names


NAMES = _names()
#: Words before the licence's name where something is put under it.
LEAD = (
    r"^(?:spdx license identifier |license (?=\P{Z}+(?: \P{Z}+){0,6}$)|"
    r"(?:(?:W){0,12}?(?:is|are|was|were|be|been|can) (?:W){0,8}?)?"
    r"(?:licensed|released|distributed|available|published|provided|shared|covered|subject|redistribute it and or modify it)"
    r" (?:to you )?(?:under|by|to) )"
).replace("W", r"(?!(?:not|never|no|if|unless|whether) )[\p{L}\p{N}]+ ")
#: What may follow the name in the same sentence.
TAIL = r" (?:see|which|that|found|as found|with|for|in|at|http|https|copyright|c|a copy|cc by)(?: .*)?$"
#: Words that tell no licence from another.
FILLERS = r"\b(?:as published by the free software foundation|terms and conditions of|terms of|either of|either|of|the|an?|licenses?|version|v|only|international|unported|universal|generic)\b|(?<=gpl)v(?=[0-9])|\bv(?=[0-9])"
#: One of these stems stands in every known sentence.
STEMS = "(?i)licen[sc]|permission notice|permission is|permission to|warranty|redistribut|rights reserved|public domain|(?:released|distributed|available|published|provided|shared|covered)\\s+(?:under|by)|subject\\s+to"
#: A sentence ends at its mark before white space, at an empty line, and before a line that opens a notice.
BREAKS = r"(?<=[.;:!?])\s+|\n\s*\n|\n(?=\W*(?:Licensed|Released|This work|This program|Permission is|Copyright|SPDX|Redistribution|All rights|Licen[sc]e:[\s\u00a0]|(?:This|The) \w+ (?:is|are) (?:\w+ )?(?:licensed|released|distributed|available))\b)"
#: Breaks after these openings are no ends of sentences.
JOINS = r"(?i)(license-identifier:|license at:?|either:|free software[:;]|software foundation[:;]|\bv\.|(?<![^\n])[^\p{L}\n]*+licen[sc]e:(?=[^\n]{1,60}(?:\n|$)))\s+"
#: A line that names a licence after a colon ends there.
LINES = r"(?i)(licen[sc]e(?:-identifier)?:[ \t]*[^\s][^\n]*)\n"


def sentences(text: Column) -> Column:
    """Normalised sentences of a text, in order."""
    lines = F.regexp_replace(text, LINES, "$1\n\n")
    parts = F.split(F.regexp_replace(lines, JOINS, "$1\u00a0"), BREAKS, -1)
    plain = lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " "))
    return F.transform(parts, lambda s: F.regexp_replace(plain(s), "licenc", "licens"))


def _table(entries: dict[str, str]) -> Column:
    return F.create_map(*map(F.lit, chain.from_iterable(entries.items())))


def _named(sentence: Column) -> Column:
    """Identifiers of the licences that a sentence puts something under, in order."""
    rest = F.regexp_replace(F.regexp_replace(sentence, LEAD, ""), TAIL, "")
    names = F.split(rest, " (?:and or|and|or)(?: |$)", -1)
    plain = lambda name: F.trim(F.regexp_replace(F.regexp_replace(name, FILLERS, " "), " +", " "))
    table = _table({name: f"named-{licence}" for name, licence in NAMES.items()})
    found = F.array_compact(F.transform(names, lambda name: F.try_element_at(table, plain(name))))
    return F.when(sentence.rlike(LEAD), found).otherwise(F.array().cast("array<string>"))


def known_sentences(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order; none for a null text."""
    table = _table({sentence: name for name, sentence in SENTENCES.items()})
    known = lambda s: F.try_element_at(table, s)
    found = F.flatten(F.transform(sentences(text), lambda s: F.when(known(s).isNotNull(), F.array(known(s))).otherwise(_named(s))))
    return F.when(text.rlike(STEMS), found).otherwise(F.array().cast("array<string>"))


def licenses(known: Column) -> Column:
    """Licences whose rules hold for a sequence of identifiers, each once, by name.

    Notices of every licence reserve rights, so ``PROPRIETARY`` stands only alone.
    """
    line = F.concat(F.lit("|"), F.array_join(known, "||"), F.lit("|"))
    held = [F.when(line.like("%" + "%".join(f"|{name}|" for name in order) + "%"), F.lit(name)) for name, order in RULES]
    named = F.transform(F.filter(known, lambda name: name.startswith("named-")), lambda name: F.substring(name, 7, 99))
    found = F.array_sort(F.array_distinct(F.concat(F.array_compact(F.array(*held)), named)))
    return F.when(F.size(found) > 1, F.array_remove(found, PROPRIETARY)).otherwise(found)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """(doc_id, licenses, sentences) of every row.

    ``sentences`` are the identifiers found, in order, repeats included; both
    arrays are empty for null and empty texts.
    """
    found = documents.select("doc_id", known_sentences(F.col("text").cast("string")).alias("sentences"))
    listed = F.when(F.size("sentences") > 0, licenses(F.col("sentences"))).otherwise(F.array().cast("array<string>"))
    return found.select("doc_id", listed.alias("licenses"), "sentences")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return scan_licenses(read_table(spark, root, "documents"))
