"""Licence scans by sentence recognition.

A text's sentences are normalised and looked up among known licence sentences.
The identifiers found, in text order, are then matched against ordered rules:
a full licence text is a sequence of sentences, a notice a single one. Notices
and SPDX tags that name several licences give an identifier for each.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclotab.llm.common import read_table

#: Licence names as titles and notices give them, normalised: a version is its
#: number only, without a final ".0".
LICENSE_NAMES = {
    "apache license 2": "Apache-2.0",
    "apache software license 2": "Apache-2.0",
    "apache 2": "Apache-2.0",
    "mit license": "MIT",
    "bsd license": "BSD",
    "2-clause bsd license": "BSD-2-Clause",
    "bsd 2-clause license": "BSD-2-Clause",
    "simplified bsd license": "BSD-2-Clause",
    "3-clause bsd license": "BSD-3-Clause",
    "bsd 3-clause license": "BSD-3-Clause",
    "new bsd license": "BSD-3-Clause",
    "isc license": "ISC",
    "mozilla public license 2": "MPL-2.0",
    "mpl 2": "MPL-2.0",
    **{f"{name}{number}": f"{label}{version}"
       for names, label, versions in (
           (("gnu general public license", "gnu gpl", "gpl"), "GPL", {" 2": "-2.0", " 3": "-3.0"}),
           (("gnu lesser general public license", "gnu library general public license", "gnu lgpl", "lgpl"), "LGPL",
            {" 2": "-2.0", " 2.1": "-2.1", " 3": "-3.0"}),
           (("gnu affero general public license", "gnu agpl", "agpl"), "AGPL", {" 3": "-3.0"}))
       for name in names for number, version in {"": "", **versions}.items()},
    "cc0 1": "CC0-1.0",
    "cc by 4": "CC-BY-4.0",
    "cc by-sa 4": "CC-BY-SA-4.0",
    "cc by-nc 4": "CC-BY-NC-4.0",
    "cc by-nd 4": "CC-BY-ND-4.0",
    "cc by-nc-sa 4": "CC-BY-NC-SA-4.0",
    "cc by-nc-nd 4": "CC-BY-NC-ND-4.0",
    "creative commons attribution 4 international license": "CC-BY-4.0",
    "creative commons attribution-sharealike 4 international license": "CC-BY-SA-4.0",
    "creative commons attribution-noncommercial 4 international license": "CC-BY-NC-4.0",
    "boost software license": "BSL-1.0",
    "boost software license 1": "BSL-1.0",
    "eclipse public license 1": "EPL-1.0",
    "eclipse public license - 1": "EPL-1.0",
    "eclipse public license 2": "EPL-2.0",
    "eclipse public license - 2": "EPL-2.0",
    "zlib license": "Zlib",
    "zlib/libpng license": "Zlib",
    "artistic license 2": "Artistic-2.0",
    "zero-clause bsd license": "0BSD",
    "unlicense": "Unlicense",
}
# Tags and short notices give the SPDX identifier itself.
LICENSE_NAMES |= {label.lower().removesuffix(".0"): label for label in LICENSE_NAMES.values()}

#: Patterns of whole sentences of licence texts, normalised, and the identifier of each.
LICENSE_SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and/or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    "the software": "mit-notice",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the "
    "warranties of merchantability fitness for a particular purpose and noninfringement": "mit-warranty",
    "permission to use copy modify and(?:/or)? distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution": "bsd-binary",
    "(?:neither the name of .*)?nor the names of (?:its|any|other) contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission": "bsd-endorse",
    "you may not use this file except in compliance with the license": "apache-compliance",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to "
    "alter it and redistribute it freely subject to the following restrictions": "zlib-grant",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license the software to use reproduce display distribute execute and "
    "transmit the software and to prepare derivative works of the software and to permit third-parties to whom the "
    "software is furnished to do so all subject to the following": "boost-grant",
}

#: Sequences of identifiers and the licence that each stands for. Earlier rules
#: take their identifiers first, so longer sequences precede their parts.
LICENSE_RULES = (
    (("mit-grant", "mit-notice", "mit-warranty"), "MIT"),
    (("mit-grant", "mit-notice"), "MIT"),
    (("isc-grant",), "ISC"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("under:Apache-2.0", "apache-compliance"), "Apache-2.0"),
    (("unlicense",), "Unlicense"),
    (("zlib-grant",), "Zlib"),
    (("boost-grant",), "BSL-1.0"),
    *(((f"under:{name}{later}",), name + later) for name in sorted(set(LICENSE_NAMES.values()))
      for later in ("", "-or-later") if not later or re.search("GPL-", name)),
)

#: Every sentence that can be recognised holds one of these words.
ANCHOR = "licen[cs]e|permission|redistribution|copyright|public domain|released under|available under|distributed under"

_NOTICE = (r"^(?:(?:(?:this|the|all) (?:[^ ]+ ){1,5}(?:is|are) (?:made )?)?"
           r"(?:(?:dual|double|triple|multi)[ -])?(?:licen[cs]ed|released|distributed|available|published)"
           r"|(?:(?:[^ ]+ ){1,6}is free software )?(?:you (?:can|may) )?redistribute it and/or modify it"
           r"|this source code form is subject to)"
           r" (?:(?:under|the|terms|and|conditions|either|both|any|of|following|licenses) )*")
_NAME = "(?:" + "|".join(re.escape(name) for name in sorted(LICENSE_NAMES, key=len, reverse=True)) + ")"
_LATER = "(?:(?: of the license)?(?:[+]|-or-later| or (?:at your option )?(?:any )?(?:later|newer)))"
#: A name that ends in "license" or a version may go on with any word; "mit" and the like only with these.
_ENDS = "(?:$|(?<=license|[0-9]|[+]|later|newer)(?= )|(?=/| (?:-|see|as|or|and|with|by|at|in|license|the license)(?: |$)))"
#: What may stand between two names: links, files and joining words.
_BETWEEN = "(?:[ /]+(?:or|and|the|an?|either|of|at|your|option|https?|license-[a-z0-9.]+|//[^ ]+|www[.][^ ]+)(?= |/))*[ /]+"
_NAMED = f"{_NAME}{_LATER}?{_ENDS}(?:{_BETWEEN}{_NAME}{_LATER}?{_ENDS})*"
#: A title stands alone, but for the licence's date and address.
_TITLE = f"(?:the )?({_NAME})(?: (?:[0-9]+ )?[a-z]+ [0-9]{{4}})?(?: http.*)?$"
_TAG = "spdx-license-identifier "


def _sentence_breaks(text: Column) -> Column:
    """``text`` without comment marks at the line starts, with a blank line after
    each copyright line and around each SPDX tag, and without the stops and blank
    lines inside notices."""
    plain = F.regexp_replace(text, r"(?m)^[ \t]*(?:/[*]+|[*]+/?|//+|#+|--+|;+|%+)(?=\s|$)", "")
    apart = F.regexp_replace(plain, r"(?im)^([ \t]*copyright (?:[(]c[)]|©|[0-9]{4}).*)$", "$1\n")
    tagged = F.regexp_replace(apart, r"(?i)(SPDX-License-Identifier):[ \t]*([^\r\n]*)", "\n\n$1 $2\n\n")
    listed = F.regexp_replace(
        tagged, r"(?i)\b(under\s+(?:either|any|both)(?:\s+of)?(?:\s+the\s+following(?:\s+licen[cs]es)?)?):?\s+", "$1 ")
    whole = F.regexp_replace(listed, r"(?i)(free\s+software|software\s+foundation)[:;]", "$1,")
    return F.regexp_replace(whole, r"(?i)\b(v|ver)[.]\s*(?=[0-9])", "v")


def _normalised(sentence: Column) -> Column:
    """Lower case, words only; list marks and the closing full stop go."""
    words = F.regexp_replace(F.lower(sentence), r"[^a-z0-9.+/-]+", " ")
    return F.regexp_replace(F.regexp_replace(words, r"^[ *.-]+(?:[0-9]\. )?|[ .]+$", ""), "licence", "license")


def _plain_versions(sentence: Column) -> Column:
    """Licence names in the form of :data:`LICENSE_NAMES`."""
    direct = F.regexp_replace(sentence, " as published by the free software foundation", "")
    return F.regexp_replace(F.regexp_replace(direct, r"(?: either)?[ -]?v(?:er|ersion)? ?(?=[0-9])", " "),
                            r"(?<=[0-9])[.]0(?![.0-9])", "")


def _identifiers(sentences: Column) -> Column:
    """The identifiers of normalised sentences in order; unknown ones have none.
    Each step is a pass of its own, so that the next ones need not repeat it."""
    labels = F.create_map(*(F.lit(x) for pair in LICENSE_NAMES.items() for x in pair))

    def read(sentence: Column) -> Column:
        plain = _plain_versions(sentence)
        return F.struct(sentence.alias("sentence"), F.regexp_replace(plain, _NOTICE, "> ").alias("plain"))

    def names(s: Column) -> Column:
        """The known sentence, or the names in a tag, a notice or a title."""
        known = [F.when(s["sentence"].rlike(f"^(?:{pattern})$"), F.lit(i)) for pattern, i in LICENSE_SENTENCES.items()]
        tag = F.split(F.regexp_replace(s["plain"], f"^{_TAG}|-only(?= |$)", ""), " ")
        notice = F.regexp_extract_all(F.regexp_extract(s["plain"], f"^> {_NAMED}", 0), F.lit(f"{_NAME}{_LATER}?"), F.lit(0))
        found = (F.when(s["plain"].startswith(_TAG), tag).when(s["plain"].startswith("> "), notice)
                 .otherwise(F.array(F.regexp_extract(s["plain"], f"^{_TITLE}", 1))))
        return F.struct(F.coalesce(*known).alias("known"), found.alias("names"))

    def identifier(name: Column) -> Column:
        label = labels[F.regexp_replace(name, f"{_LATER}$", "")]
        later = F.when(label.contains("GPL-") & name.rlike(f"{_LATER}$"), "-or-later").otherwise("")
        return F.concat(F.lit("under:"), label, later)

    def identifiers(s: Column) -> Column:
        return F.when(s["known"].isNotNull(), F.array(s["known"])).otherwise(F.transform(s["names"], identifier))

    found = F.flatten(F.transform(F.transform(F.transform(sentences, read), names), identifiers))
    return F.filter(found, lambda i: i.isNotNull())


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with ``sentence_ids`` (recognised licence sentences in text
    order) and ``licenses`` (what the rules make of them, sorted, each once).

    A line break ends a sentence in some texts and wraps it in others; the
    reading that recognises more is taken, and the wrapped one if they are even. Null and empty texts, and texts
    without licence sentences, give empty lists. Columns of these names that
    ``docs`` already has are replaced.
    """
    none = F.array().cast("array<string>")

    def recognised(text: Column, ends: str) -> Column:
        sentences = F.filter(F.split(text, ends), lambda s: F.lower(s).rlike(ANCHOR) | F.lower(s).contains("warrant")
                             | F.lower(s).contains("in compliance"))
        return _identifiers(F.transform(sentences, _normalised))

    def best(text: Column) -> Column:
        readings = F.array(recognised(text, r"(?<=[.:;!?])\s+|\n"), recognised(text, r"(?<=[.:;!?])\s+|\n\s*\n"))
        return F.array_max(F.transform(readings, lambda ids, i: F.struct(F.size(ids), i, ids.alias("ids"))))["ids"]

    ids = F.when(F.lower("text").rlike(ANCHOR), F.transform(F.array(_sentence_breaks(F.col("text"))), best)[0])
    found = docs.withColumn("sentence_ids", F.coalesce(ids, none))

    def apply_rule(state: Column, rule: Column) -> Column:
        """Take the rule's sequence out of what is left, and note its licence."""
        hit = F.contains(state["left"], rule["sequence"])
        return F.struct(F.when(hit, F.replace(state["left"], rule["sequence"], F.lit("||"))).otherwise(state["left"])
                        .alias("left"),
                        F.when(hit, F.array_append(state["licenses"], rule["license"])).otherwise(state["licenses"])
                        .alias("licenses"))

    rules = F.array(*(F.struct(F.lit("|" + "||".join(ids) + "|").alias("sequence"), F.lit(name).alias("license"))
                      for ids, name in LICENSE_RULES))
    start = F.struct(F.concat(F.lit("|"), F.array_join("sentence_ids", "||"), F.lit("|")).alias("left"),
                     none.alias("licenses"))
    matched = F.aggregate(rules, start, apply_rule, lambda s: F.sort_array(F.array_distinct(s["licenses"])))
    return found.withColumn("licenses", F.when(F.size("sentence_ids") > 0, matched).otherwise(none))


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or carries."""
    return scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
