"""Find licence notices in texts by their likeness to templates.

A line and a template are compared by the Dice coefficient of their sets of word pairs:
twice the pairs in common over the sum of both sizes. Sets whose sizes differ too much
cannot reach the threshold, and a line that does shares so many pairs with its template
that it has one of any few that are picked; texts without those are settled by a search.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Notices by SPDX identifier, as authors put them into a line of text.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]


def plain_text(text: Column) -> Column:
    """Lower case, one space for all that is no letter or digit; line feeds stay."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def word_pairs(line: Column) -> Column:
    """Distinct neighbouring words; none for fewer than two words."""
    words = F.split(F.trim(line), " ")
    n = F.size(words)
    pairs = F.zip_with(F.slice(words, F.lit(1), n - 1), F.slice(words, F.lit(2), n - 1), lambda a, b: F.concat_ws(" ", a, b))
    return F.when(n > 1, F.array_distinct(pairs)).otherwise(F.array().cast("array<string>"))


def find_licenses(
    docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, threshold: float = 0.8, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Lines of docs that are like a notice: the id, line_number (from 0), line, license and dice.

    A line goes to its likest notice, of equal ones to the first identifier by name. Null and
    empty texts have no such lines. Repeated rows give their lines each; other columns are ignored.
    """
    spark = docs.sparkSession
    templates = (
        spark.createDataFrame(notices, "license string, notice string")
        .select("license", word_pairs(plain_text(F.col("notice"))).alias("pairs"))
        .collect()  # the notices given
    )
    sizes = [len(t["pairs"]) for t in templates]
    least, most = min(sizes) * threshold / (2 - threshold), max(sizes) * (2 - threshold) / threshold
    known = F.array(*(F.struct(F.lit(t["license"]).alias("license"), F.array(*map(F.lit, t["pairs"])).alias("pairs")) for t in templates))

    telling = set()
    for t in templates:
        spare = len(t["pairs"]) - math.ceil(len(t["pairs"]) * threshold / (2 - threshold) - 1e-9)
        telling |= set(sorted(t["pairs"], key=lambda pair: (-len(pair), pair))[: spare + 1])
    may_match = lambda c: reduce(or_, (F.contains(c, F.lit(pair)) for pair in sorted(telling)))

    # The search comes before the texts are rewritten, in one pass over each.
    anywhere = "|".join(pair.replace(" ", r"[^\p{L}\p{N}\n]+") for pair in sorted(telling))
    texts = docs.where(F.lower(F.col(text)).rlike(anywhere)).select(F.col(id_column).alias("id"), plain_text(F.col(text)).alias("text"))
    lines = texts.select("id", F.posexplode(F.split("text", "\n")).alias("line_number", "line")).where(may_match(F.col("line")))
    n_words = F.length(F.trim("line")) - F.length(F.replace(F.trim("line"), F.lit(" "))) + 1
    # A line with repeated pairs has fewer of them than words, so only the lower bound holds here.
    some = lines.where(n_words > least).withColumn("pairs", word_pairs(F.col("line")))
    some = some.where(F.size("pairs").between(least, most))
    size = F.size("pairs")
    fitting = F.filter(known, lambda t: (size >= F.size(t["pairs"]) * (threshold / (2 - threshold))) & (size <= F.size(t["pairs"]) * ((2 - threshold) / threshold)))
    dice = F.transform(
        fitting,
        lambda t: F.struct(
            (-2.0 * F.size(F.array_intersect(F.col("pairs"), t["pairs"])) / (size + F.size(t["pairs"]))).alias("minus_dice"), t["license"].alias("license")
        ),
    )
    best = some.withColumn("best", F.array_min(dice)).where(F.col("best.minus_dice") <= -threshold)
    return best.select(
        F.col("id").alias(id_column), "line_number", F.trim("line").alias("line"), "best.license", (-F.col("best.minus_dice")).alias("dice")
    )
