"""Licence notices in texts: a trained classifier of paragraphs, confirmed by comparison with templates.

Sparse logistic regression over word pairs tells the licence families apart
from each other and from other text. Only pairs with a weight matter, so a
paragraph without any is ``none`` by the model's own intercepts. A prediction
stands if it is probable enough and the paragraph has most of the word pairs of
one of the family's names or passages; else the notice counts as ``unknown``.
A notice that stands also gives the other families whose whole names it holds.
How probable is enough follows from notices held back from training, and from
notices of licences that belong to no family.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NONE, UNKNOWN = "none", "unknown"

# names by which notices refer to the licences of a family
NAMES = {
    "apache": ["Apache License", "Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0 license"],
    "bsd": ["BSD 3-Clause License", "BSD 2-Clause License", "New BSD License", "BSD-style license", "BSD License"],
    "cc-by": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License", "CC BY 3.0"],
    "cc-by-nc": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 3.0"],
    "cc-by-sa": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 3.0"],
    "cc0": ["CC0 1.0 Universal", "Creative Commons Zero 1.0 Universal", "CC0 1.0 Universal Public Domain Dedication"],
    "gpl": ["GNU General Public License", "GNU GPL", "GNU General Public License, version 3", "GNU General Public License, version 2", "GNU GPL v3", "GPL-3.0 license"],
    "isc": ["ISC License", "ISC-style license", "The ISC License (ISC)"],
    "lgpl": ["GNU Lesser General Public License", "GNU LGPL", "GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPL-2.1 license"],
    "mit": ["MIT License", "MIT-style license", "The MIT License (MIT)"],
    "mpl": ["Mozilla Public License", "Mozilla Public License, version 2.0", "MPL-2.0 license", "Mozilla Public License 2.0"],
}
# identifiers and short forms, which need a word before them to mean a licence
SHORT_NAMES = {
    "apache": ["Apache-2.0", "Apache 2.0", "Apache"],
    "bsd": ["BSD-3-Clause", "BSD-2-Clause", "BSD"],
    "cc-by": ["CC-BY-4.0", "CC-BY-3.0"],
    "cc-by-nc": ["CC-BY-NC-4.0", "CC-BY-NC-3.0"],
    "cc-by-sa": ["CC-BY-SA-4.0", "CC-BY-SA-3.0"],
    "cc0": ["CC0-1.0", "CC0"],
    "gpl": ["GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "GPLv2", "GPLv3", "GPL v2", "GPL v3", "GPL"],
    "isc": ["ISC"],
    "lgpl": ["LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "LGPLv2.1", "LGPLv3", "LGPL v3", "LGPL"],
    "mit": ["MIT"],
    "mpl": ["MPL-2.0", "MPL 2.0", "MPL"],
}
SHORT_NOTICES = ["SPDX-License-Identifier: {}", "License: {}", "Licensed under {}.", "Licensed under the {}.", "Released under {}", "Dual-licensed under {}"]
BEFORE_SHORT = ["identifier", "license", "under", "under the"]
BEFORE_FURTHER = ["and", "or", "and the", "or the"]  # before the second licence of a sentence
# passages by which the licence texts and their standard headers are known
PASSAGES = {
    "apache": [
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer",
        "may be used to endorse or promote products derived from this software without specific prior written permission",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this program",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU Lesser General Public License along with this library",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
        "THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License. If a copy of the MPL was not distributed with this file"],
}
# licences of no family: these train the class of unknown licences, those held back only calibrate
UNFAMILIAR = [
    "Eclipse Public License 2.0", "Boost Software License, Version 1.0", "zlib License", "GNU Free Documentation License",
    "Open Software License 3.0", "European Union Public License", "PostgreSQL License", "Python Software Foundation License",
]
HELD_BACK = ["Artistic License 2.0", "Microsoft Public License", "GNU Affero General Public License, version 3", "CC BY-ND 4.0"]
NOTICES = [
    "{}", "Licensed under {}.", "Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}.",
    "This work is licensed under {}", "Distributed under the terms of the {}. See the file LICENSE for details.",
    "This program is free software: you can use it under the terms of the {}", "Available under the {}, without warranty of any kind.",
    "Copyright the authors. All code here is under the {}",
]
# a paragraph with one of these and a name that ends in "license" is a notice, whatever the name
GRANTS = ["licensed under", "released under", "distributed under", "available under"]
# sentences that speak of licences, but aren't notices
OTHERS = [
    "All rights reserved.", "The license plate was lost.", "A driving license is required by law.", "See the license agreement.",
    "Permission was granted by the committee.", "Licensed under the terms of our own agreement.", "This work is copyright of the authors.",
    "The general public was invited.", "A version of the story was released under the bridge.", "Distributed under the table.",
    "Students of Harvard and MIT met the Apache.", "The license MIT and the state gave was old.",
]


# A line break ends a paragraph, unless it seems to wrap a sentence: after 40 to 100 characters, without a
# full stop, and not next to a blank line or before the start of another notice.
_NO_WORD = r"[^\p{L}\p{N}\n]"
PARAGRAPH_END = (
    rf"\n(?:(?<![^\n]{{40}}\n)|(?<=[^\n]{{101}}\n)|(?<=[.!?:;]{_NO_WORD}{{0,9}}\n)|(?<=\n{_NO_WORD}{{0,99}}\n)"
    rf"|(?={_NO_WORD}*+(?:\n|$|(?:This|Licensed|Released|Distributed|Available|Copyright)\b)))"
)


def word_pairs(paragraph: Column) -> Column:
    """Neighbouring words of a paragraph, in lower case, without punctuation."""
    words = F.filter(F.split(F.lower(paragraph), "[^\\p{L}\\p{N}]+"), lambda w: w != "")
    both = lambda w: F.transform(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), lambda x, i: F.concat_ws(" ", x, F.get(w, i + 1)))
    return F.transform(F.array(words), both)[0]


@dataclass(frozen=True)
class LicenceModel:
    """Weights of word pairs and intercept for each class, and how probable a family must be."""

    intercepts: dict[str, float]
    weights: dict[str, dict[str, float]]
    templates: list[tuple[str, list[str]]]  # family and word pairs of each name and passage
    further: list[tuple[str, list[str]]]  # of the names that may follow another licence
    least_probability: float


def least_probability(judged: list[tuple[float, bool]]) -> float:
    """Bound with the fewest errors over probabilities of right and wrong families: middle of the first widest gap."""
    ends = [0.0, *sorted({p for p, _ in judged}), 1.0]
    errors = lambda bound: sum((p >= bound) != right for p, right in judged)
    low, high = min(zip(ends, ends[1:]), key=lambda gap: (errors(sum(gap) / 2), gap[0] - gap[1]))
    return (low + high) / 2


def fit_notices(documents: DataFrame, sample_documents: int = 300) -> LicenceModel:
    """Train on passages, on notices made from the names, and on paragraphs of ordinary text.

    Every fourth notice is held back to calibrate how probable a family must be.

    The ordinary text is that of the ``sample_documents`` documents whose ids have
    the lowest hash, without paragraphs that speak of licences. Their ids are
    chosen first, so no other text leaves its task.
    """
    spark = documents.sparkSession
    notices = [(notice.format(name), family) for family, names in NAMES.items() for name in names for notice in NOTICES]
    held_back = [n for i, n in enumerate(notices) if (i + i // len(NOTICES)) % 4 == 3]
    passages = [(passage, family) for family, own in PASSAGES.items() for passage in own]
    unfamiliar = [(notice.format(name), UNKNOWN) for name in UNFAMILIAR for notice in NOTICES]
    short = [(name, family) for family, names in SHORT_NAMES.items() for name in names]
    tags = [(notice.format(name), family) for name, family in short for notice in SHORT_NOTICES]
    training = [n for n in notices if n not in held_back] + unfamiliar + (passages + tags) * 3 + [(t, NONE) for t in OTHERS * 3]
    made = spark.createDataFrame(training, "text string, family string")
    chosen = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents)
    sample = documents.join(F.broadcast(chosen), "doc_id", "left_semi")
    ordinary = sample.select(F.explode(F.split("text", PARAGRAPH_END)).alias("text")).where("not text rlike '(?i)licen[cs]e|copyright'")
    rows = made.union(ordinary.limit(20 * sample_documents).withColumn("family", F.lit(NONE)))
    rows = rows.select(word_pairs(F.col("text")).alias("pairs"), "family")

    known = CountVectorizer(inputCol="pairs", outputCol="features", binary=True).fit(rows.where(F.col("family") != NONE))
    families = [NONE, UNKNOWN, *NAMES]
    place = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    training = known.transform(rows).select("features", place.cast("double").alias("label"))
    model = LogisticRegression(regParam=0.0005, elasticNetParam=1.0, family="multinomial", maxIter=60)
    training = training.coalesce(1).cache()
    model = model.fit(training)
    training.unpersist()
    matrix = model.coefficientMatrix.toArray()
    weights = {f: {known.vocabulary[k]: float(w) for k, w in enumerate(row) if w} for f, row in zip(families, matrix)}
    full = [(name, family) for family, names in NAMES.items() for name in names]
    follow = lambda words: [(f"{word} {name}", family) for name, family in short for word in words]

    def with_pairs(named: list[tuple[str, str]]) -> list[tuple[str, list[str]]]:
        rows = spark.createDataFrame(named, "name string, family string")
        return [tuple(r) for r in rows.select("family", word_pairs(F.col("name"))).collect()]

    templates, further = with_pairs(full + passages + follow(BEFORE_SHORT)), with_pairs(full + follow(BEFORE_SHORT + BEFORE_FURTHER))
    fitted = LicenceModel(dict(zip(families, map(float, model.interceptVector))), weights, templates, further, 0.0)

    others = [(notice.format(name), UNKNOWN) for name in HELD_BACK for notice in NOTICES]
    checked = spark.createDataFrame(held_back + others, "text string, family string").coalesce(1)
    found = checked.select("family", F.explode(licences(F.col("text"), fitted)).alias("n")).where(F.col("n.family") != UNKNOWN)
    judged = [(r["n"]["probability"], r["n"]["family"] == r["family"]) for r in found.collect()]
    return replace(fitted, least_probability=least_probability(judged))


def licences(text: Column, model: LicenceModel) -> Column:
    """Array of ``paragraph`` (number of its first line, from 0), ``family`` and ``probability`` of the notices in each whole text.

    Null and empty texts have none. Notices of no known family, or that match
    no name of it, are ``unknown``. A paragraph that names several licences has a
    row for each, the likeliest first.
    """
    vocabulary = sorted({pair for own in model.weights.values() for pair in own} | set(GRANTS))

    def scored(found: Column) -> Column:
        """The likeliest family, or none if that is likelier than all families together."""
        raw = []
        for family, intercept in model.intercepts.items():
            own = model.weights[family]
            table = F.create_map(*(F.lit(x) for item in own.items() for x in item)) if own else None
            total = F.aggregate(found["pairs"], F.lit(intercept), lambda s, p: s + F.coalesce(F.try_element_at(table, p), F.lit(0.0))) if own else F.lit(intercept)
            raw.append(F.struct(F.exp(total).alias("p"), F.lit(family).alias("family")))
        is_none = list(model.intercepts).index(NONE)
        none, named = raw[is_none]["p"], F.array(*raw[:is_none], *raw[is_none + 1 :])
        granted = F.exists(found["pairs"], lambda p: p.isin(GRANTS)) & F.exists(found["pairs"], lambda p: p.rlike(" licen[cs]e$"))
        sums = F.struct(none.alias("none"), named.alias("named"))

        def best(s: Column) -> Column:
            top, rest = F.array_max(s["named"]), F.aggregate(s["named"], F.lit(0.0), lambda t, x: t + x["p"])
            return F.struct(
                found["paragraph"].alias("paragraph"),
                found["pairs"].alias("pairs"),
                F.when(s["none"] >= rest, F.when(granted, UNKNOWN).otherwise(NONE)).otherwise(top["family"]).alias("family"),
                (top["p"] / (s["none"] + rest)).alias("probability"),
                F.transform(s["named"], lambda x: F.struct((x["p"] / (s["none"] + x["p"])).alias("p"), x["family"].alias("family"))).alias("alone"),
            )

        return F.transform(F.array(sums), best)[0]

    def listed(templates: list[tuple[str, list[str]]]) -> Column:
        """One literal; names and pairs hold letters, digits, spaces and hyphens only."""
        texts = lambda pairs: ", ".join(f"'{pair}'" for pair in sorted(set(pairs)))
        return F.expr("array(" + ", ".join(f"struct('{f}' AS family, array({texts(pairs)}) AS pairs)" for f, pairs in templates) + ")")

    def confirmed(x: Column) -> Column:
        """The paragraph's notices: its likeliest family, if a template confirms it, and the others it names."""
        common = lambda t: F.size(F.array_intersect(x["pairs"], t["pairs"]))
        like = F.exists(listed(model.templates), lambda t: (t["family"] == x["family"]) & (3 * common(t) >= 2 * F.size(t["pairs"])))
        sure = like & (x["probability"] >= model.least_probability)
        notice = lambda family, p: F.struct(x["paragraph"].alias("paragraph"), family.alias("family"), p.alias("probability"))
        whole = F.filter(listed(model.further), lambda t: (t["family"] != x["family"]) & (common(t) == F.size(t["pairs"])))
        others = F.filter(x["alone"], lambda a: F.array_contains(whole["family"], a["family"]))
        both = F.concat(F.array(notice(x["family"], x["probability"])), F.transform(others, lambda a: notice(a["family"], a["p"])))
        return F.when(sure, both).otherwise(F.array(notice(F.lit(UNKNOWN), x["probability"])))

    def found(paragraphs: Column) -> Column:
        numbered = F.transform(paragraphs, lambda p, i: F.struct(i.alias("paragraph"), word_pairs(p).alias("pairs")))
        with_weight = F.filter(numbered, lambda x: F.exists(x["pairs"], lambda pair: pair.isin(vocabulary)))
        named = F.flatten(F.transform(F.filter(F.transform(with_weight, scored), lambda x: x["family"] != NONE), confirmed))

        def first_line(x: Column) -> Column:
            before = F.slice(paragraphs, 1, x["paragraph"])
            return F.aggregate(before, x["paragraph"], lambda n, p: n + F.length(p) - F.length(F.replace(p, F.lit("\n"), F.lit(""))))

        return F.transform(named, lambda x: x.withField("paragraph", first_line(x)))

    return F.transform(F.array(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END)), found)[0]
