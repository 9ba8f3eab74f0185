"""Licence texts and notices, found by the digest of their canonical form.

Case, punctuation, white space, copyright lines and equivalent spellings do not matter to a
licence. Texts are brought to a form without them, and their digests are joined with those of
known licence texts. A whole document can be a licence, and so can each of its lines a notice.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldscope.llm.frames import keyed

#: Spellings that count as the same word.
EQUIVALENT = {
    "licence": "license",
    "licenced": "licensed",
    "licencing": "licensing",
    "sublicence": "sublicense",
    "non commercial": "noncommercial",
    "merchantibility": "merchantability",
    "organisation": "organization",
    "authorisation": "authorization",
    "favour": "favor",
    "judgement": "judgment",
    "fulfil": "fulfill",
    "per cent": "percent",
    "https": "http",
}

#: SPDX identifiers, and names under which notices refer to them.
NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache-2.0"],
    "MIT": ["the MIT License", "MIT"],
    "GPL-2.0-only": ["the GNU General Public License, version 2", "GPL-2.0-only", "GPLv2"],
    "GPL-3.0-only": ["the GNU General Public License, version 3", "GPL-3.0-only", "GPLv3"],
    "LGPL-3.0-only": ["the GNU Lesser General Public License, version 3", "LGPL-3.0-only", "LGPLv3"],
    "AGPL-3.0-only": ["the GNU Affero General Public License, version 3", "AGPL-3.0-only", "AGPLv3"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "MPL-2.0", "MPL 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "BSD-2-Clause"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "BSD-3-Clause"],
    "ISC": ["the ISC License", "ISC"],
    "CC0-1.0": ["CC0 1.0", "CC0-1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "CC-BY-4.0", "the Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "the Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "the Creative Commons Attribution-NoDerivatives 4.0 International License"],
}

#: How notices are worded round a name.
NOTICES = [
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "This work is licensed under {}",
    "This work is released under {}",
    "This software is licensed under {}",
    "This project is licensed under {}",
    "This file is licensed under {}",
    "SPDX-License-Identifier: {}",
]

#: Short licence texts, without their copyright lines. Longer ones are files in ``licence_texts``.
TEXTS = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
        EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
        IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE
        USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
        ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF
        USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
        OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        See the License for the specific language governing permissions and limitations under the License.""",
}

#: Titles that files put above short licences.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License'],
}
#: Where longer texts begin if their title lines are missing, and where they may end early.
CUTS = {
    "Apache-2.0": (["TERMS AND CONDITIONS FOR USE", "1. Definitions."], ["END OF TERMS AND CONDITIONS", "APPENDIX: How to apply"]),
    "GPL-2.0-only": (["Everyone is permitted", "Preamble"], ["END OF TERMS AND CONDITIONS", "How to Apply These Terms"]),
    "GPL-3.0-only": (["Everyone is permitted", "Preamble"], ["END OF TERMS AND CONDITIONS", "How to Apply These Terms"]),
    "LGPL-3.0-only": (["Everyone is permitted", "This version of"], []),
    "MPL-2.0": (["1. Definitions"], []),
    "CC0-1.0": (["CC0 1.0 Universal", "Statement of Purpose"], []),
    "CC-BY-4.0": (["Creative Commons Corporation", "Creative Commons Attribution 4.0", "By exercising"], ["Creative Commons is not a party"]),
    "CC-BY-SA-4.0": (["Creative Commons Corporation", "Creative Commons Attribution-ShareAlike 4.0", "By exercising"], ["Creative Commons is not a party"]),
}
#: Words after "copyright" or "(c)" in running text, where a line break does not make a copyright line.
_PROSE = "also|and|are|disclaimer|doctrines|holders?|if|including|interest|laws?|license|like|line|more|notices?|on|or|owners?|ownership|patent|permission|resulting|statement|then|those|treaty|under|you"
_COPYRIGHT = rf"(?m)^\W*((copyright|\(c\))(?!\W+({_PROSE})\b)|©)[^\n]*$"


def whole_texts() -> list[tuple[str, str]]:
    """Licences and their whole texts, with and without title lines and appendices."""
    short, found = list(TEXTS.items()), []
    for file in resources.files("foldscope.llm").joinpath("licence_texts").iterdir():
        licence, text = file.name.removesuffix(".txt").removesuffix("_spdx"), file.read_text(encoding="utf-8")
        if licence not in CUTS:
            text = text[text.index("Redistribution and use"):]
            short += [(licence, text), (licence, re.sub(r"(?m)^\d\. ", "", text))]
            continue
        starts, ends = CUTS[licence]
        stops = [len(text), *(text.rindex(end) for end in ends if end in text)]
        found += [(licence, text[start:stop]) for start in [0, *map(text.index, starts)] for stop in stops]
    for licence, text in short:
        heads = [f"{title}\n{reserved}\n" for title in ["", *TITLES.get(licence, [])] for reserved in ("", "All rights reserved.")]
        found += [(licence, head + text) for head in heads]
    return found


def canonical(text: Column) -> Column:
    """The text in lower case without copyright lines and punctuation, and with one spelling of each word."""
    text = F.regexp_replace(F.lower(text), _COPYRIGHT, " ")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")
    text = F.concat(F.lit(" "), F.trim(text), F.lit(" "))
    for spelling, word in EQUIVALENT.items():
        text = F.replace(text, F.lit(f" {spelling} "), F.lit(f" {word} "))
    return F.trim(text)


def known_licences(spark: SparkSession, texts: dict[str, list[str]] | None = None) -> DataFrame:
    """``digest, licence`` of known texts: those given by licence, or the built-in texts and notices."""
    if texts is None:
        texts = {licence: [notice.format(name) for notice in NOTICES for name in names] for licence, names in NAMES.items()}
        for licence, text in whole_texts():
            texts[licence].append(text)
    rows = [(licence, text) for licence, each in texts.items() for text in each]
    known = spark.createDataFrame(rows, "licence string, text string")
    return known.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "licence").distinct()


def licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``key, id, licences, whole``: the licences that each document names, and whether it is one.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each line, and each whole
    text, is looked up among the ``digest, licence`` rows of ``known``. Licences come in alphabetic
    order. Null and empty texts, and texts of punctuation alone, have none. Rows that repeat an id
    are looked up each.
    """
    texts = keyed(docs)
    known = known_licences(docs.sparkSession) if known is None else known
    lines = F.split("text", "\n")
    parts = F.concat(F.array(F.struct(F.col("text").alias("part"), F.lit(True).alias("whole"))), F.when(F.size(lines) > 1, F.transform(F.array_distinct(lines), lambda line: F.struct(line.alias("part"), F.lit(False).alias("whole")))).otherwise(F.array()))
    looked_up = texts.select("key", F.explode(parts).alias("p")).select("key", "p.whole", canonical(F.col("p.part")).alias("form")).filter("form <> ''")
    found = looked_up.select("key", "whole", F.sha2("form", 256).alias("digest")).join(known, "digest")
    found = found.groupBy("key").agg(F.array_sort(F.collect_set("licence")).alias("licences"), F.max("whole").alias("whole"))
    empty = F.array().cast("array<string>")
    return texts.select("key", "id").join(found, "key", "left").select("key", "id", F.coalesce("licences", empty).alias("licences"), F.coalesce("whole", F.lit(False)).alias("whole"))
