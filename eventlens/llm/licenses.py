"""Licence recognition by known sentences and ordered rules.

Texts are normalised to lower-case words and numbers; sentence and line ends are
kept as marks.  Each sentence that licences are known to use maps to an identifier.
The identifiers of a text, in their order, are then matched against rules; the
most specific rules come first and use up the sentences that they match, so a
shorter licence inside a longer one is not reported again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.texts import free_name

NAME = "<name>"  # stands for one to twelve words in a sentence
SPDX = "spdx license identifier"
# Sentences of common licences and notices, by identifier, as lower-case words without punctuation; "plus" is the sign.
SENTENCES = {
    "mit_named": ["released under the mit license", "licensed under the mit license", "this project is licensed under the mit license", "released under the terms of the mit license", "licensed under the terms of the mit license", "distributed under the mit license", "spdx license identifier mit"],
    "mit_grant": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions"],
    "mit_notice": ["the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "as_is": ["the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement", "the software is provided as is and the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness"],
    "isc_named": ["spdx license identifier isc"],
    "isc_grant": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"],
    "apache_2": ["licensed under the apache license version 2 0", "licensed under the apache license version 2 0 the license", "spdx license identifier apache 2 0"],
    "apache_terms": ["you may not use this file except in compliance with the license"],
    "gpl_2": ["this work is licensed under the gnu general public license version 2", "spdx license identifier gpl 2 0 only", "spdx license identifier gpl 2 0"],
    "gpl_3": ["this work is licensed under the gnu general public license version 3", "licensed under the gnu general public license version 3", "spdx license identifier gpl 3 0 only", "spdx license identifier gpl 3 0"],
    "gpl_2_later": ["this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version", "spdx license identifier gpl 2 0 or later", "spdx license identifier gpl 2 0 plus"],
    "gpl_3_later": ["this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version", "spdx license identifier gpl 3 0 or later", "spdx license identifier gpl 3 0 plus"],
    "lgpl_2_1": ["spdx license identifier lgpl 2 1 only", "spdx license identifier lgpl 2 1", "licensed under the gnu lesser general public license version 2 1"],
    "lgpl_2_1_later": ["this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version", "spdx license identifier lgpl 2 1 or later", "spdx license identifier lgpl 2 1 plus"],
    "lgpl_3": ["licensed under the gnu lesser general public license version 3", "spdx license identifier lgpl 3 0 only"],
    "agpl_3": ["licensed under the gnu affero general public license version 3", "spdx license identifier agpl 3 0 only"],
    "mpl_2": ["this source code form is subject to the terms of the mozilla public license v 2 0", "spdx license identifier mpl 2 0"],
    "bsd_2_named": ["spdx license identifier bsd 2 clause"],
    "bsd_3_named": ["spdx license identifier bsd 3 clause"],
    "bsd_grant": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "bsd_source": ["redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"],
    "bsd_binary": ["redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"],
    "bsd_names": ["neither the name of <name> nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"],
    "cc_by_4": ["licensed under cc by 4 0", "spdx license identifier cc by 4 0", "this work is licensed under a creative commons attribution 4 0 international license"],
    "cc_by_sa_4": ["licensed under cc by sa 4 0", "spdx license identifier cc by sa 4 0", "this work is licensed under a creative commons attribution sharealike 4 0 international license"],
    "cc_by_nc_4": ["licensed under cc by nc 4 0", "spdx license identifier cc by nc 4 0", "this work is licensed under a creative commons attribution noncommercial 4 0 international license"],
    "cc_0": ["licensed under cc0 1 0", "spdx license identifier cc0 1 0", "this work is dedicated to the public domain"],
    "unlicense": ["this is free and unencumbered software released into the public domain", "spdx license identifier unlicense"],
}

# Licence and the sentences that show it, in this order; any other known sentence between them breaks the match.
RULES = [
    ("BSD-3-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_names"]),
    ("BSD-2-Clause", ["bsd_grant", "bsd_source", "bsd_binary"]),
    ("MIT", ["mit_named", "mit_grant", "mit_notice", "as_is"]),
    ("MIT", ["mit_grant", "mit_notice", "as_is"]),
    ("MIT", ["mit_grant", "mit_notice"]),
    ("ISC", ["isc_grant", "as_is"]),
    ("ISC", ["isc_grant"]),
    ("Apache-2.0", ["apache_2", "apache_terms"]),
    ("Apache-2.0", ["apache_2"]),
    ("MIT", ["mit_named"]),
    ("ISC", ["isc_named"]),
    ("BSD-2-Clause", ["bsd_2_named"]),
    ("BSD-3-Clause", ["bsd_3_named"]),
    ("GPL-2.0-or-later", ["gpl_2_later"]),
    ("GPL-3.0-or-later", ["gpl_3_later"]),
    ("GPL-2.0-only", ["gpl_2"]),
    ("GPL-3.0-only", ["gpl_3"]),
    ("LGPL-2.1-or-later", ["lgpl_2_1_later"]),
    ("LGPL-2.1-only", ["lgpl_2_1"]),
    ("LGPL-3.0-only", ["lgpl_3"]),
    ("AGPL-3.0-only", ["agpl_3"]),
    ("MPL-2.0", ["mpl_2"]),
    ("CC-BY-4.0", ["cc_by_4"]),
    ("CC-BY-SA-4.0", ["cc_by_sa_4"]),
    ("CC-BY-NC-4.0", ["cc_by_nc_4"]),
    ("CC0-1.0", ["cc_0"]),
    ("Unlicense", ["unlicense"]),
]

def _with_ends(text: Column) -> Column:
    """Lower-case words with one space between them, or one line feed where a line ends or a stop precedes white space."""
    ends = F.regexp_replace(F.replace(F.lower(text), F.lit("+"), F.lit(" plus")), r"[.:;!?]\s", "\n")
    words = F.regexp_replace(ends, r"[^\p{L}\p{N}\r\n]+", " ")
    lines = F.regexp_replace(F.concat(F.lit("\n"), words, F.lit("\n")), r" ?[\r\n][ \r\n]*", "\n")
    # An expression such as "MIT OR Apache-2.0" is read as one identifier per licence.
    apart = F.regexp_replace(lines, rf"(?<=\n{SPDX}[ \n][^\n]{{1,99}}) (?:or|and) (?!later\b)", f"\n{SPDX} ")
    return F.when(F.contains(F.lower(text), F.lit("spdx")), apart).otherwise(lines)


def known_sentences(text: str | Column) -> Column:
    """Identifiers of the licence sentences in a text, in order.

    A known sentence counts where it begins and ends at a sentence or line end
    of the text.  Within it, lines may be wrapped anywhere and its own stops
    don't matter, so headings, lists and wrapped text can alternate freely.
    """
    identifiers = F.create_map(*[F.lit(x) for name, known in SENTENCES.items() for s in known for x in (s, name)])
    patterns = {s: s.replace(" ", r"[ \n]").replace(NAME, r"(?:[\p{L}\p{N}]+[ \n]){0,11}?[\p{L}\p{N}]+")
                for sentences in SENTENCES.values() for s in sentences}
    known = "|".join(patterns.values())
    text = F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit(""))
    found = F.regexp_extract_all(_with_ends(text), F.lit(rf"\n({known})(?=\n)"), F.lit(1))

    def identifier(sentence: Column) -> Column:
        for named in (s for s in patterns if NAME in s):
            sentence = F.regexp_replace(sentence, f"^{patterns[named]}$", named)
        return F.element_at(identifiers, F.translate(sentence, "\n", " "))

    return F.transform(found, identifier)


def _matched(sentences: Column) -> Column:
    """Licences of a sequence of identifiers.  What a rule has matched is marked and not matched again."""
    start = F.struct(F.concat(F.lit(" "), F.array_join(sentences, "  "), F.lit(" ")).alias("left"),
                     F.array().cast("array<string>").alias("found"))
    rules = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(" " + "  ".join(rule) + " ").alias("rule"))
                      for name, rule in RULES])

    def apply(state: Column, rule: Column) -> Column:
        hit = F.contains(state["left"], rule["rule"])
        return F.when(hit, F.struct(F.replace(state["left"], rule["rule"], F.lit(" | ")).alias("left"),
                                    F.array_union(state["found"], F.array(rule["license"])).alias("found"))).otherwise(state)

    return F.aggregate(rules, start, apply, lambda state: F.array_sort(state["found"]))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``license_sentences`` (identifiers in order) and ``licenses`` (SPDX names, sorted, each once).

    Both are empty arrays where nothing is recognised, as in null and empty
    texts.  Input columns with these names are replaced.
    """
    seen = free_name(docs, "seen")
    found = docs.withColumn(seen, F.explode(F.array(known_sentences(text))))  # recognised once, used twice
    nothing = F.array().cast("array<string>")
    return found.withColumns({"license_sentences": F.col(seen), "licenses": F.when(F.size(seen) > 0, _matched(F.col(seen)))
                              .otherwise(nothing)}).drop(seen)
