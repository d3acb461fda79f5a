"""Recognises licences in texts by their sentences.

A text is cut into sentences, each reduced to its bare words. Sentences known
from licences get an identifier; the identifiers, in the order they stand in
the text, are matched against rules: the sentences that make up a licence or
its notice. A rule that is only the beginning of a longer one yields to it, so
a text is named by its longest match. Whoever a sentence names as owner makes
no difference. Only column functions are used.

Defined results: null and empty texts, and texts without a licence, give no
row; case, punctuation and line breaks make no difference; repeated rows are
each reported; a licence that a text states several times gives one row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What licences ask of users.
TERMS = {
    "notice": ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "CC-BY-4.0"],
    "share-alike": ["GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later",
                    "CC-BY-SA-4.0"],
    "network share-alike": ["AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"],
    "weak share-alike": ["LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0", "LGPL-3.0-only",
                         "LGPL-3.0-or-later", "MPL-2.0"],
    "non-commercial": ["CC-BY-NC-4.0"],
    "public domain": ["CC0-1.0", "Unlicense", "0BSD"],
}

#: Names by which notices call a licence, in bare words and without "version" and ".0".
NAMES = {
    "MIT": ["mit license", "mit licence", "mit", "expat license"],
    "ISC": ["isc license", "isc"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license"],
    "Apache-2.0": ["apache license 2", "apache 2 license", "apache 2", "apache software license 2"],
    "MPL-2.0": ["mozilla public license 2", "mpl 2"],
    "CC-BY-4.0": ["cc by 4", "creative commons attribution 4 international license"],
    "CC-BY-SA-4.0": ["cc by sa 4", "creative commons attribution sharealike 4 international license"],
    "CC-BY-NC-4.0": ["cc by nc 4", "creative commons attribution noncommercial 4 international license"],
    "CC0-1.0": ["cc0", "cc0 1", "cc0 1 universal"],
    "Unlicense": ["unlicense"],
}

#: The GNU licences' short and long names and versions.
GNU = [("GPL", "general public license", ["2.0", "3.0"]), ("LGPL", "lesser general public license", ["2.1", "3.0"]),
       ("AGPL", "affero general public license", ["3.0"])]

#: Known sentences of licence texts in bare words, by identifier.
SENTENCES = {
    "mit-grant":
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation "
        "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
        "permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-condition":
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the software",
    "isc-grant":
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant":
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted",
    "bsd-grant":
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met",
    "bsd-source":
        "redistributions of source code must retain the above copyright notice this list of conditions and the following "
        "disclaimer",
    "bsd-binary":
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
        "following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names":
        "neither the name of the owner nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission",
    "mpl-subject": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc0-waiver": "to the extent possible under law the owner has waived all copyright",
    "unlicense-release": "this is free and unencumbered software released into the public domain",
}

#: Sentences that name an owner, and how they are written above.
OWNERS = [
    (r"^neither the names? of .{1,200}? nor the names of (?:its|any|the) contributors may",
     "neither the name of the owner nor the names of its contributors may"),
    (r"^to the extent possible under law .{1,200}? ha(?:s|ve) waived all copyright.*",
     "to the extent possible under law the owner has waived all copyright"),
]

#: Licences and their sentences in order.
RULES = [
    ("MIT", ["mit-grant", "mit-condition"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("MPL-2.0", ["mpl-subject"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("Unlicense", ["unlicense-release"]),
    *((f"{short}-{version}-or-later", [f"{short.lower()}-grant", f"later-than-{version}"])
      for short, _, versions in GNU for version in versions),
]

#: A sentence ends at its mark or at a line without words. A point inside a
#: number, or after an initial, a company's form or the "v" of a version ends nothing.
SENTENCE_END = r"(?<!\b(?:v|\p{Lu}|Inc|Ltd|Corp|Co))[.;:!?][^\p{L}\p{N}\s]{0,3}\s|\n[^\p{L}\p{N}\n]*\n"

#: Lines without a mark at their end are sentences too, if the next starts like
#: one and not with a word from the middle of a licence's name.
LINE_END = (r"\n(?=[^\p{L}\n]{0,20}\p{Lu}\p{Ll})(?![^\p{L}\n]{0,20}(?:General|Lesser|Affero|Public|Commons|Attribution|"
            r"International|Licen[sc]e|Version|Clause)\b)")

#: What stands around the licence's name in a notice, in bare words.
NOTICE = (r"^(?:(?:this|the|all|our) (?:[a-z0-9]+ ){1,5}?(?:is|are) |it is |is |are )?(?:(?:dual|also|hereby) )?"
          r"(?:licensed|released|distributed|available|made available|published|provided) (?:to you )?"
          r"under (?:the terms (?:and conditions )?of )?(?:the |an? )?(.*?)(?: the license| (?:please )?see .*)?$")

#: Words that all known sentences hold one of, which spares most others.
LIKELY = r"(?i)licen[sc]|permi|redistribut|unencumbered|waived all|\bunder\s+(?:the\s+)?(?:gnu|[al]?gpl|mit|cc|mpl|isc|apache)"

SPDX = r"SPDX-License-Identifier:[ \t]*([^\n]*)"


def _bare(text: str) -> str:
    return re.sub(r"[^a-z0-9]+", " ", text.lower()).strip()


def _known() -> dict[str, str]:
    """Identifier of every known sentence and of every way to name a licence."""
    known = {words: name for name, words in SENTENCES.items()}
    known |= {f"under {n}": f"notice-{license}" for license, names in NAMES.items() for n in names}
    known |= {f"spdx {_bare(license)}": f"spdx-{license}" for group in TERMS.values() for license in group}
    for short, long, versions in GNU:
        for version in versions:
            name, number = f"{short}-{version}", _bare(version.removesuffix(".0"))
            known |= {f"under {gnu}{called} {number}{later}": f"notice-{name}{suffix}" for gnu in ("gnu ", "")
                      for called in (short.lower(), long) for later, suffix in (("", ""), (" or later", "-or-later"))}
            # The notice is one sentence or, with a semicolon before "either", two.
            free = f"you can redistribute it and or modify it under the terms of the gnu {long} "
            by = "as published by the free software foundation"
            known[free + by] = f"{short.lower()}-grant"
            for v in {number, _bare(version)}:
                later = f"either version {v} of the license or at your option any later version"
                known |= {later: f"later-than-{version}", f"{free}{by} {later}": f"notice-{name}-or-later"}
                known |= {sentence: f"notice-{name}-only" for sentence in (
                    f"{free}version {v} {by}", f"{free}{by} version {v}", f"{free}{by} version {v} of the license")}
    return known


KNOWN = _known()


def bare_words(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^a-z0-9]+", " "))


def _replaced(text: Column, *changes: tuple[str, str]) -> Column:
    for pattern, new in changes:
        text = F.regexp_replace(text, pattern, new)
    return text


def _identified(words: Column) -> Column:
    """The identifier of a sentence in bare words; null if it is not known."""
    known = F.map_from_arrays(F.array(*map(F.lit, KNOWN)), F.array(*map(F.lit, KNOWN.values())))
    name = _replaced(F.regexp_extract(words, NOTICE, 1), (r" ?(?:version ?|v ?)(?=\d)", " "), (r"(?<=\d) 0\b", ""),
                     (r" or (?:at your option )?any later version$", " or later"))
    return F.try_element_at(known, F.when(name != "", F.concat(F.lit("under "), name)).otherwise(
        _replaced(words, (r"\bmodify and distribute\b", "modify and or distribute"), *OWNERS)))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of a text in order, then those of its
    SPDX lines."""
    def of(sentence: Column) -> Column:
        whole = F.array_compact(F.array(_identified(bare_words(sentence))))
        lines = F.array_compact(F.transform(F.split(sentence, LINE_END), lambda s: _identified(bare_words(s))))
        return F.when(F.size(whole) > 0, whole).otherwise(lines)

    likely = F.filter(F.split(text, SENTENCE_END), lambda s: s.rlike(LIKELY))
    # "GPL-2.0+" is the older way to write "GPL-2.0-or-later".
    stated = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(SPDX), F.lit(1)), lambda s: F.split(
        F.regexp_replace(s, r"\+", "-or-later"), r"\s+(?:OR|AND|WITH)\s+|[()]")))
    tags = F.transform(stated, lambda s: F.concat(F.lit("spdx "), bare_words(s)))
    return F.concat(F.flatten(F.transform(likely, of)), F.array_compact(F.transform(tags, _identified)))


def matched_rules(ids: Column) -> Column:
    """The licences whose sentences follow one another among the identifiers."""
    line = F.concat(F.lit(" "), F.array_join(ids, " "), F.lit(" "))
    terms = {license: asked for asked, group in TERMS.items() for license in group}
    single = [(name.split("-", 1)[1], [name]) for name in dict.fromkeys(KNOWN.values())
              if name.startswith(("notice-", "spdx-"))]

    def stands(parts: list[str]) -> Column:
        rest = line
        for _, longer in RULES:
            if len(longer) > len(parts) and longer[:len(parts)] == parts:
                rest = F.replace(rest, F.lit(f" {' '.join(longer)} "), F.lit("  "))
        return F.contains(rest, F.lit(f" {' '.join(parts)} "))

    return F.array_distinct(F.array_compact(F.array(*(
        F.when(stands(parts), F.struct(F.lit(name).alias("license"), F.lit(terms[name]).alias("terms")))
        for name, parts in RULES + single))))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """(doc_id, license, terms, sentences) for each licence a document states."""
    found = documents.select("doc_id", sentence_ids(F.col("text").cast("string")).alias("sentences")).where(
        F.size("sentences") > 0)
    return found.select("doc_id", F.explode(matched_rules(F.col("sentences"))).alias("m"), "sentences").select(
        "doc_id", "m.license", "m.terms", "sentences")
