"""Find licence notices and licence texts in documents, with built-in Spark functions only."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, functions as F

# Standard notices, by SPDX identifier.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions: The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    *((f"{short}-{version}", f"This {thing} is free software; you can redistribute it and/or modify it under the terms of the "
                             f"GNU {name}General Public License as published by the Free Software Foundation; either version "
                             f"{version.removesuffix('.0')} of the License, or (at your option) any later version.")
      for short, name, thing, versions in (("GPL", "", "program", ("2.0", "3.0")), ("AGPL", "Affero ", "program", ("3.0",)),
                                           ("LGPL", "Lesser ", "library", ("2.1", "3.0")))
      for version in versions),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
)
# The notices and the whole licence texts, which lie beside this module in files named by their identifiers.
LICENSE_TEXTS = NOTICES + tuple((path.stem, path.read_text(encoding="utf-8"))
                                for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt")))
GAP = r"[^\p{L}\p{N}]+"


def words_of(text: Column) -> Column:
    """The words of a text, with case, signs and spacing evened out."""
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), GAP, " "), " "), "")


def word_pairs(words: Column) -> Column:
    """Each word but the last with the word after it."""
    size = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, size), F.slice(words, 2, size), lambda a, b: F.concat_ws(" ", a, b))


def telling_pairs(texts: Sequence[Sequence[str]], min_dice: float) -> list[str]:
    """Word pairs of which a text similar to any of the given sets of pairs must have at least one.

    A similar text shares a least number of pairs, so it cannot lack all of
    one more than the rest. The longest pairs are taken, as the rarest.
    """
    chosen: set[str] = set()
    for pairs in texts:
        may_lack = len(pairs) - math.ceil(len(pairs) * min_dice / (2 - min_dice) - 1e-9)
        chosen.update(sorted(pairs, key=lambda p: (-len(p), p))[:may_lack + 1])
    return sorted(chosen)


def any_of(phrases: Iterable[str]) -> str:
    """A regular expression for any of the phrases, which tries each common beginning once."""
    tree: dict = {}
    for phrase in phrases:
        node = tree
        for sign in phrase:
            node = node.setdefault(sign, {})
        node[""] = {}

    def pattern(node: dict) -> str:
        if "" in node:  # a longer phrase adds nothing
            return ""
        parts = [(GAP if sign == " " else sign) + pattern(after) for sign, after in sorted(node.items())]
        return parts[0] if len(parts) == 1 else "(?:" + "|".join(parts) + ")"

    return pattern(tree)


def computed(df: DataFrame, *columns: Column | str) -> DataFrame:
    """``df.select(*columns)``, with each column worked out once however often later steps use it."""
    return df.select(F.inline(F.array(F.struct(*columns))))


def find_licenses(docs: DataFrame, texts: Sequence[tuple[str, str]] = LICENSE_TEXTS, min_dice: float = 0.8) -> DataFrame:
    """Licence notices and texts anywhere in documents: doc_id, line, license_id, dice.

    ``docs`` has doc_id and text; other columns are ignored. ``line`` is where
    the passage begins, from 1; it may share its lines with other words and
    run over several. It is 0 if the passage has several lines and the
    document as a whole is similar to the same licence, as a licence file is.

    Passages are compared with the ``texts`` by the Dice coefficient of their
    different word pairs, 2 * common / (own + theirs), and count at or above
    ``min_dice``. Compared are the whole document and, around each word pair
    that a text has once, the line and the stretch as long as the text that
    has the pair at the same place. Of passages that mostly overlap, the one
    with the most common pairs is returned, then the most similar, then the
    first in the alphabet.

    Documents without any of the pairs that every similar text has are left
    out beforehand. Null and empty texts and single words match nothing;
    repeated rows are reported each. Everything happens next to the scan,
    without a shuffle.
    """
    spark = docs.sparkSession
    given = spark.createDataFrame(list(texts), "license_id string, text string")
    own = [(r["license_id"], r["pairs"]) for r in given.select("license_id", word_pairs(words_of(F.col("text"))).alias("pairs")).collect()
           if r["pairs"]]
    if not own:
        return docs.select(F.col("doc_id").cast("long"), F.lit(0).alias("line"), F.lit("").alias("license_id"),
                           F.lit(0.0).alias("dice")).limit(0)

    def listed(pairs: Iterable[str]) -> Column:
        return F.split(F.lit("|".join(pairs)), r"\|")

    def placed(pairs: list[str]) -> list[str]:
        times = Counter(pairs)
        return [p if times[p] == 1 else "" for p in pairs]

    known = F.array(*[F.struct(F.lit(i).alias("id"), listed(dict.fromkeys(pairs)).alias("pairs"), listed(placed(pairs)).alias("placed"))
                      for i, pairs in own])
    telling = "(?<![a-z])" + any_of(telling_pairs([list(dict.fromkeys(pairs)) for _, pairs in own], min_dice))
    least = min_dice / (2 - min_dice)  # the share of a text's pairs that a similar passage has at least
    text = F.col("text").cast("string")
    lines = computed(docs.filter(F.rlike(F.lower(text), F.lit(telling))), F.col("doc_id").cast("long").alias("doc_id"),
                     F.transform(F.split(text, "\n"), words_of).alias("lines"))
    paired = computed(lines, "doc_id", F.transform("lines", F.size).alias("sizes"), word_pairs(F.flatten("lines")).alias("pairs"),
                      F.flatten(F.transform("lines", lambda words, i: F.array_repeat(i + 1, F.size(words)))).alias("line_of"))
    near = computed(paired, "doc_id", "sizes", "pairs", "line_of", F.filter(known, lambda t: F.size(
        F.array_intersect("pairs", t["pairs"])) >= F.size(t["pairs"]) * least - 1e-9).alias("near")).filter(F.size("near") > 0)

    def with_places(t: Column) -> Column:
        """A text with the numbers of the document's pairs that it has once, each with its number in the text."""
        places = F.transform("pairs", lambda p, i: F.struct((i + 1).alias("at"), F.array_position(t["placed"], p).cast("int").alias("own")))
        return F.struct(t.alias("text"), F.filter(places, lambda p: p["own"] > 0).alias("places"))

    def stretches(t: Column) -> Column:
        """First pair and number of pairs of everything to compare with a text."""
        def stretch(first: Column, size: Column) -> Column:
            return F.struct(first.cast("int").alias("first"), size.cast("int").alias("size"))

        length = F.size(t["text"]["placed"])
        around = F.transform(t["places"], lambda p: stretch(F.greatest(p["at"] - p["own"] + 1, F.lit(1)),
                                                            length + F.least(p["at"] - p["own"], F.lit(0))))
        own_lines = F.transform(F.array_distinct(F.transform(t["places"], lambda p: F.get("line_of", p["at"] - 1))),
                                lambda n: stretch(F.array_position("line_of", n), F.get("sizes", n - 1) - 1))
        return F.filter(F.array_distinct(F.concat(F.array(stretch(F.lit(1), F.size("pairs"))), around, own_lines)),
                        lambda s: s["size"] >= F.size(t["text"]["pairs"]) * least - 1e-9)

    def compared(t: Column, s: Column) -> Column:
        pairs = F.array_distinct(F.slice("pairs", s["first"], s["size"]))
        return F.struct(F.size(F.array_intersect(pairs, t["pairs"])).alias("common"), F.size(pairs).alias("size"), s.alias("at"))

    def passage(t: Column, c: Column) -> Column:
        """Sorts before the passages it is preferred to."""
        first, end = c["at"]["first"], F.least(c["at"]["first"] + c["at"]["size"], F.size("pairs") + 1)
        return F.struct((-c["common"]).alias("common"), (F.lit(-2.0) * c["common"] / (c["size"] + F.size(t["pairs"]))).alias("unlike"),
                        t["id"].alias("license_id"), (~F.array_contains(t["pairs"], F.get("pairs", first - 1))).alias("early"),
                        first.alias("first"), end.alias("end"))

    def similar(t: Column) -> Column:
        every = F.transform(F.transform(stretches(t), lambda s: compared(t["text"], s)), lambda c: passage(t["text"], c))
        return F.filter(every, lambda p: p["unlike"] <= -min_dice)

    placed_texts = computed(near, "doc_id", "sizes", "pairs", "line_of", F.transform("near", with_places).alias("near"))
    found = computed(placed_texts, "doc_id", "line_of", F.size("pairs").alias("n_pairs"),
                     F.array_sort(F.flatten(F.transform("near", similar))).alias("found")).filter(F.size("found") > 0)

    def overlap(a: Column, b: Column) -> Column:
        shared = F.least(a["end"], b["end"]) - F.greatest(a["first"], b["first"])
        return shared * 2 > F.least(a["end"] - a["first"], b["end"] - b["first"])

    best = F.reduce("found", F.slice("found", 1, 0), lambda kept, p: F.when(
        F.exists(kept, lambda k: overlap(k, p)), kept).otherwise(F.concat(kept, F.array(p))))
    first_line, last_line = F.get("line_of", F.col("p.first") - 1), F.get("line_of", F.col("p.end") - 1)
    whole = F.exists("found", lambda w: (w["first"] == 1) & (w["end"] == F.col("n_pairs") + 1) & (w["license_id"] == F.col("p.license_id")))
    return found.select("*", F.explode(best).alias("p")).select(
        "doc_id", F.when((first_line < last_line) & whole, 0).otherwise(first_line).alias("line"), "p.license_id", (-F.col("p.unlike")).alias("dice"))
