"""Find licence notices in text by comparing it with licence templates.

Texts are read as lower-case words, so comment marks, line ends and punctuation do not
matter. A stretch of words is compared with a template by the Dice coefficient of their
sets of word bigrams. Compared are

* every line, sentence and paragraph, with the templates whose size lets it reach the threshold;
* for notices inside longer text, or over several paragraphs, every stretch as long as a
  template in which one of the template's telling words stands where the template has it.

Any match holds one of a few telling words of its template, which rules out most texts by
one search. Of overlapping matches the one that shares most bigrams with its template is
kept, so a licence is not taken for another that its text contains or resembles.

Defined cases: null and empty texts have no licence; stretches of one word have no bigram
and match nothing; of equally good templates the first by name counts; repeated rows
are scanned alike; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.spans import bind, overlaps
from shelfline.llm.words import text_or_empty
from shelfline.sources.tables import read_table

def _gnu(name: str, version: str) -> tuple[str, ...]:
    """Notice and file headers of a licence of the GNU family."""
    terms = f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} License"
    return (
        f"This work is licensed under the GNU {name} License, version {version}.",
        f"{terms} version {version} as published by the Free Software Foundation.",
        f"{terms} as published by the Free Software Foundation, either version {version} of the License, or "
        "(at your option) any later version.",
        f"{terms} as published by the Free Software Foundation, either version {version} of the License, or "
        "(at your option) any later version. This program is distributed in the hope that it will be useful, but "
        "WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR "
        f"PURPOSE. See the GNU {name} License for more details. You should have received a copy of the GNU {name} "
        "License along with this program. If not, see <https://www.gnu.org/licenses/>.",
    )


def _creative_commons(short: str, name: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {short} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
    )


_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
    "in compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0"
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
    "other materials provided with the distribution."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction'
)
_MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

#: Notices, file headers and granting paragraphs of common licences.
TEMPLATES = {
    "AGPL-3.0": _gnu("Affero General Public", "3"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        _APACHE,
        f"{_APACHE} Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or '
        "implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    "BSD-2-Clause": ("Released under the BSD 2-Clause License.", _BSD),
    "BSD-3-Clause": (
        "Released under the BSD 3-Clause License.",
        f"{_BSD} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
        "or promote products derived from this software without specific prior written permission.",
    ),
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": (
        "Released into the public domain under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
    "GPL-2.0": _gnu("General Public", "2"),
    "GPL-3.0": _gnu("General Public", "3"),
    "ISC": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL-2.1": _gnu("Lesser General Public", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public", "3"),
    "MIT": (
        "Released under the MIT License.",
        _MIT,
        f"{_MIT}, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject "
        "to the following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software.",
    ),
    "MPL-2.0": (
        _MPL,
        f"{_MPL} If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
}

#: Words, and what ends a paragraph, a line or a sentence.
PARTS = r"[a-z0-9]++|\n[\x20\t\r\n]*\n|\n|[.!?](?=\s)"


def _words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def _bigrams(text: str) -> list[str]:
    words = _words(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})


def telling_words(template: str, threshold: float) -> set[str]:
    """Words of which any matching block has at least one.

    A block at the threshold shares at least ``t / (2 - t)`` of the template's bigrams.
    The longest words are taken until the bigrams without any of them are fewer.
    """
    bigrams, chosen = _bigrams(template), set()
    for word in sorted(set(_words(template)), key=lambda w: (-len(w), w)):
        free = [b for b in bigrams if not chosen & set(b.split())]
        if len(free) < threshold / (2 - threshold) * len(bigrams):
            break
        chosen.add(word)
    return chosen


def _blocks(parts: Column, n_words: Column) -> Column:
    """Lines, sentences and paragraphs as word ranges, each packed into one number (start, then end)."""
    def kind(p: Column) -> Column:
        return F.when(~F.startswith(p, F.lit("\n")), 1).when(F.length(p) > 1, 2).otherwise(0)

    ends = F.array_compact(F.transform(parts, lambda p, i: F.when(~F.regexp_like(p, F.lit("^[a-z0-9]")), i * 4 + kind(p))))
    # The parts before an end, without the ends among them, are words.
    ends = F.transform(ends, lambda e, i: F.struct((F.shiftright(e, 2) - i).alias("at"), (e % 4).alias("kind")))

    def between(cuts: Column) -> Column:
        return F.transform(
            F.slice(cuts, F.lit(2), F.size(cuts)), lambda end, i: F.shiftleft(F.get(cuts, i).cast("long"), 32) + end
        )

    def ranges(ends: Column, *kinds: int) -> Column:
        cuts = F.filter(ends, lambda e: e["kind"].isin(*kinds))["at"]
        return bind(F.concat(F.array(F.lit(0)), cuts, F.array(n_words)), between)

    return bind(ends, lambda e: F.array_distinct(F.concat(ranges(e, 0, 2), ranges(e, 1, 2), ranges(e, 2))))


def licence_matches(text: Column | str, threshold: float = 0.8) -> Column:
    """``similarity`` and ``license`` of every notice, by its best template."""
    t = text_or_empty(text)
    notices = [(name, notice) for name, notices in TEMPLATES.items() for notice in notices]
    templates, places = [], {}
    for k, (name, notice) in enumerate(notices):
        own, words, telling = _bigrams(notice), _words(notice), telling_words(notice, threshold)
        fields = {
            "license": name,
            "n_words": len(words),
            "low": math.ceil(threshold / (2 - threshold) * len(own) - 1e-9),
            "high": math.floor((2 - threshold) / threshold * len(own) + 1e-9),
        }
        bigrams = F.array(*map(F.lit, own)).alias("bigrams")
        templates.append(F.struct(*[F.lit(v).alias(c) for c, v in fields.items()], bigrams))
        for before, word in enumerate(words):
            if word in telling:
                places.setdefault(word, []).append(before * len(notices) + k)
    templates = F.array(*templates)
    anchors = F.array(*map(F.lit, places))
    of_word = F.create_map(*[c for w, found in places.items() for c in (F.lit(w), F.array(*map(F.lit, found)))])
    search = F.lit("(?i)(?<![a-z0-9])(?:" + "|".join(sorted(places)) + ")(?![a-z0-9])")

    def match(start: Column, end: Column, pairs: Column, template: Column) -> Column:
        """Ordered from the best: most shared bigrams, then most similar."""
        shared = F.size(F.array_intersect(pairs, template["bigrams"]))
        return bind(
            shared,
            lambda n: F.struct(
                (-n).alias("shared"),
                (-2 * n / (F.size(pairs) + F.size(template["bigrams"]))).alias("distance"),
                template["license"].alias("license"),
                start.alias("start"),
                end.alias("end"),
            ),
        )

    def matches(parts: Column, words: Column, pairs: Column) -> Column:
        def within(start: Column, end: Column) -> Column:
            return F.array_distinct(F.slice(pairs, start + 1, F.greatest(end - start - 1, F.lit(0))))

        def block(code: Column) -> Column:
            start, end = F.shiftright(code, 32).cast("int"), (code % 2**32).cast("int")
            return bind(
                within(start, end),
                lambda own: F.transform(
                    F.filter(templates, lambda m: F.size(own).between(m["low"], m["high"])),
                    lambda m: match(start, end, own, m),
                ),
            )

        def telling_block(code: Column) -> Column:
            start, end = F.shiftright(code, 32).cast("int"), (code % 2**32).cast("int")
            return (end - start > 1) & F.arrays_overlap(F.slice(words, start + 1, end - start), anchors)

        def starts(word: Column, at: Column) -> Column:
            """Where the templates with this word would start, packed with the template's number."""
            return F.transform(
                F.element_at(of_word, word),
                lambda p: F.greatest(at - F.floor(p / len(notices)), F.lit(0)) * len(notices) + p % len(notices),
            )

        def window(code: Column) -> Column:
            start, template = F.floor(code / len(notices)).cast("int"), F.get(templates, (code % len(notices)).cast("int"))
            end = F.least(start + template["n_words"], F.size(words))
            return bind(template, lambda m: bind(within(start, end), lambda own: match(start, end, own, m)))

        blocks = F.flatten(F.transform(F.filter(_blocks(parts, F.size(words)), telling_block), block))
        told = F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(*places), starts(w, i))))
        windows = F.transform(F.array_distinct(F.flatten(told)), window)
        return F.filter(F.concat(blocks, windows), lambda m: -m["distance"] >= threshold)

    def apart(found: Column) -> Column:
        """The best matches, none overlapping a better one."""
        return F.aggregate(
            F.array_sort(found),
            F.filter(found, lambda m: F.lit(False)),
            lambda kept, m: F.when(overlaps(m, kept), kept).otherwise(F.concat(kept, F.array(m))),
        )

    def notices_of(parts: Column) -> Column:
        return bind(
            F.filter(parts, lambda p: F.regexp_like(p, F.lit("^[a-z0-9]"))),
            lambda words: bind(
                F.transform(F.slice(words, F.lit(2), F.size(words)), lambda w, i: F.concat_ws(" ", F.get(words, i), w)),
                lambda pairs: bind(matches(parts, words, pairs), apart),
            ),
        )

    found = bind(F.regexp_extract_all(F.lower(t), F.lit(PARTS), F.lit(0)), notices_of)
    named = F.transform(found, lambda m: F.struct((-m["distance"]).alias("similarity"), m["license"].alias("license")))
    return F.when(F.regexp_like(t, search), named).otherwise(F.array().cast("array<struct<similarity:double,license:string>>"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document, and the similarity of the closest notice (0 without one)."""
    found = read_table(spark, data_dir, "documents").select("doc_id", licence_matches("text").alias("found"))
    return found.select(
        "doc_id",
        F.size("found").cast("long").alias("n_notices"),
        F.array_sort(F.array_distinct(F.col("found.license"))).alias("licenses"),
        F.coalesce(F.array_max("found.similarity"), F.lit(0.0)).alias("similarity"),
    )
