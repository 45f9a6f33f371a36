"""Groups of documents whose sets of word shingles have a Jaccard similarity of a threshold or more.

Multiple-global-order filtering: sort every set by one order of all shingles, rare ones first. Two
similar sets then share a shingle within their prefixes, whose length follows from the threshold.
That holds under each of ORDERS orders, so a pair that does not meet under every one is no link.
All filters are exact: no link is lost at any threshold.

Texts with equal sets form one class. Classes that meet at a shingle form a group. Most groups are
small and due to chance: all their pairs are formed, and only those whose sizes and parities (see
parities) allow a link are compared. In a larger group, each class is compared with the group's
centre, the class that meets most others. Two classes that both link to the centre need no
comparison. Of any other two that link, one differs from the centre by more than the threshold
allows, so they must share over half of what the other one changed against the centre. Prefixes of
these differences find such pairs. Where two texts meet late in their changes, too few are left to
share, and the pair is not formed. So a large group of copies takes work in proportion to its size
instead of its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ticketlake.llm.words import (
    LOWER, Texts, find_words, hash_ranges, hash_windows, map_batches, mix, share_library, sliced, texts_of, whole_windows,
)
from ticketlake.operators.components import connected_components
from ticketlake.plans import storage

SHINGLE = 4
ORDERS = 3
#: Most shingles whose frequency is sent to all tasks. It decides how good the orders are, not the result.
COMMON = 1 << 20
#: Shingles that a task counts at a time. It decides how good the orders are, not the result.
STRETCH = 1 << 20
#: Largest group of which all pairs are formed.
SMALL = 64
#: Level from which a shingle is as frequent as in a large group. It decides how good the order of changes is, not the result.
FREQUENT = int(4 * np.log2(SMALL))
_SALTS = mix(np.arange(1, ORDERS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: Texts, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text and the text of each, in order of texts.

    Words are lower-cased in ASCII. A text with fewer words than a shingle has one of all its words.
    """
    low = Texts(LOWER[texts.data], texts.bounds)
    words = find_words(low)
    hashes = hash_ranges(low.data, words.start, words.end)
    inside = np.flatnonzero(whole_windows(words, size))
    shingles, doc = hash_windows(hashes, size)[inside], words.doc[inside]
    many = np.diff(words.first)
    short = np.flatnonzero((many > 0) & (many < size))
    if len(short):
        whole = many[short].astype(np.uint64)
        for k in range(size - 1):
            at = words.first[short] + k
            there = at < words.first[short + 1]
            whole[there] = mix(whole[there] * _SALTS[0] + hashes[at[there]])
        shingles, doc = np.concatenate([shingles, whole]), np.concatenate([doc, short])
        order = np.argsort(doc, kind="stable")
        shingles, doc = shingles[order], doc[order]
    new = ~pd.Series(mix(shingles + mix(doc.astype(np.uint64)))).duplicated().to_numpy()
    return shingles[new], doc[new]


def repeated_shingles(batches: Iterator[pa.RecordBatch], words: int, stretch: int = STRETCH) -> Iterator[pa.RecordBatch]:
    """Shingles that several texts of a stretch share, and how many of its texts have each.

    A stretch is a run of texts with about that many shingles. What is frequent in the whole table
    repeats within stretches; the many shingles that do not are rare and need no count.
    """

    def repeated(found: list[np.ndarray]) -> pa.RecordBatch:
        shingles, n = np.unique(np.concatenate(found), return_counts=True)
        return pa.record_batch([pa.array(shingles[n > 1].view(np.int64)), pa.array(n[n > 1])], ["shingle", "n"])

    found, size = [], 0
    for batch in sliced(batches):
        found.append(shingle_sets(texts_of(batch["text"]), words)[0])
        size += len(found[-1])
        if size >= stretch:
            yield repeated(found)
            found, size = [], 0
    if found:
        yield repeated(found)


def frequency_levels(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of all texts, in order of their hash, and a level for each that grows with its frequency."""
    found = map_batches(docs.select("text"), partial(repeated_shingles, words=words), "shingle bigint, n bigint")
    counts = found.groupBy("shingle").agg(F.sum("n").alias("n"))
    levels = storage.stored(counts.select("shingle", F.floor(4 * F.log2("n")).cast("smallint").alias("level")), "near_copies")
    sizes = levels.groupBy("level").count().toPandas().sort_values("level", ascending=False)  # one row per level
    sent = sizes["level"][sizes["count"].cumsum() <= COMMON]
    common = levels.where(F.col("level") >= int(sent.min() if len(sent) else 1 << 14)).toArrow()
    shingles, level = common["shingle"].to_numpy().view(np.uint64), common["level"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], level[order]


def frequencies(shingles: np.ndarray, common: np.ndarray, level: np.ndarray) -> np.ndarray:
    """The level of each shingle, 0 if it is not among the common ones."""
    if not len(common):
        return np.zeros(len(shingles), np.int16)
    at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
    return np.where(common[at] == shingles, level[at], np.int16(0))


def _prefixes(
    shingles: np.ndarray, doc: np.ndarray, rows: int, orders: range, percent: int, common: np.ndarray, level: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Number of shingles and a hash of the whole set for each text, and its prefix under each of the orders."""
    size = np.bincount(doc, minlength=rows)
    first = np.cumsum(size) - size
    content = np.zeros(rows, np.int64)
    if len(doc):
        content[size > 0] = mix(np.add.reduceat(mix(shingles), first[size > 0])).view(np.int64)
    frequency = frequencies(shingles, common, level)
    length = np.where(size > 0, size - (percent * size + 99) // 100 + 1, 0)
    kept = np.arange(len(doc)) - first[doc] < length[doc]
    ends = pa.array(np.append(0, np.cumsum(length)), pa.int32())
    ordered = (shingles[np.lexsort((mix(shingles * _SALTS[k]), frequency, doc))] for k in orders)
    return size, content, [pa.ListArray.from_arrays(ends, pa.array(s[kept].view(np.int64))) for s in ordered]


def parities(shingles: np.ndarray, doc: np.ndarray, rows: int) -> pa.ListArray:
    """For each text about one bit per shingle: whether the number of its shingles with that place is odd.

    A shingle changes one bit, so two texts differ in at least as many shingles as in bits. Texts
    have a power of two of 64-bit words; halves of a longer list are combined to compare it.
    """
    size = np.bincount(doc, minlength=rows)
    words = 1 << np.ceil(np.log2(np.maximum(size, 64) / 64)).astype(np.int64)
    first = np.append(0, np.cumsum(words))
    place = mix(shingles * _SALTS[0]) % (64 * words[doc]).astype(np.uint64)
    odd = np.bincount(64 * first[doc] + place.astype(np.int64), minlength=64 * first[-1]) & 1
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(np.packbits(odd.astype(np.uint8)).view(np.int64)))


def _odd_bits(a: Column, b: Column) -> Column:
    """In how many bits two parities differ; 0 if their lengths are too far apart to compare."""
    n = F.least(F.size(a), F.size(b))
    halved = lambda p: F.when(F.size(p) > n, F.zip_with(F.slice(p, 1, n), F.slice(p, n + 1, n), lambda x, y: x.bitwiseXOR(y))).otherwise(p)
    bits = F.aggregate(F.zip_with(halved(a), halved(b), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    return F.when(F.greatest(F.size(a), F.size(b)) <= 2 * n, bits).otherwise(0)


def _signatures(batches: Iterator[pa.RecordBatch], words: int, **how: object) -> Iterator[pa.RecordBatch]:
    """Each text's number of shingles, its class, its prefix under the first order, and its parities."""
    for batch in sliced(batches):
        sets = *shingle_sets(texts_of(batch["text"]), words), batch.num_rows
        size, content, prefix = _prefixes(*sets, range(1), **how)
        yield pa.record_batch(
            [batch["id"], batch["digest"], pa.array(size), pa.array(content), *prefix, parities(*sets)],
            ["id", "digest", "n_shingles", "class", "prefix", "parities"],
        )


def _other_orders(batches: Iterator[pa.RecordBatch], words: int, **how: object) -> Iterator[pa.RecordBatch]:
    """Add each text's prefixes under the other orders."""
    for batch in sliced(batches):
        size, _, prefixes = _prefixes(*shingle_sets(texts_of(batch["text"]), words), batch.num_rows, range(1, ORDERS), **how)
        yield pa.record_batch([batch["class"], batch["text"], pa.array(size), *prefixes], ["class", "text", "n_shingles", *(f"prefix_{k}" for k in range(1, ORDERS))])


def _differences(centre: pa.Array, text: pa.Array, percent: int, words: int, common: np.ndarray, level: np.ndarray) -> pa.StructArray:
    """Whether each text links to its centre, and prefixes of what it changed against the centre.

    With d changes in a text of n shingles, and m shingles in the centre, let c = (100 - percent) /
    (100 + percent). Sets of sizes n and n' link if they differ in at most c (n + n') shingles. So a text
    that links to another one shares at least d - c (n + n') changes with it, and more than
    (d + c (m - n)) / 2 if the other one does not link to the centre. The first bound gives the
    length of changes, both give that of "narrow". n_changes is d. Changes that few texts share come first: rare
    shingles that the centre lacks, then lost ones. Last are those that the centre alone has or lacks.
    """
    (old, old_of), (new, new_of) = (shingle_sets(texts_of(c), words) for c in (centre, text))
    rows = len(text)
    m, n = np.bincount(old_of, minlength=rows), np.bincount(new_of, minlength=rows)
    shingles, row = np.concatenate([new, old]), np.concatenate([new_of, old_of])
    changed = ~pd.Series(mix(shingles + mix(row.astype(np.uint64)))).duplicated(keep=False).to_numpy()
    removed = np.arange(len(row)) >= len(new)
    shingles, row, removed = shingles[changed], row[changed], removed[changed]
    frequency = frequencies(shingles, common, level)
    part = np.where(removed, 1, np.where(frequency < FREQUENT, 0, 2))
    order = np.lexsort((mix(shingles), np.where(removed, -frequency, frequency), part, row))
    shingles, row = shingles[order], row[order]
    d = np.bincount(row, minlength=rows)
    less, more = 100 - percent, 100 + percent
    linked = more * d <= less * (m + n)
    wide = np.minimum(d, less * (n + 100 * n // percent) // more + 1)
    narrow = np.minimum(wide, d - (more * d + less * (m - n)) // (2 * more))
    length = np.where(linked, narrow, wide)
    kept = np.arange(len(row)) - (np.cumsum(d) - d)[row] < length[row]
    changes = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)), pa.int32()), pa.array(shingles[kept].view(np.int64)))
    return pa.StructArray.from_arrays(
        [pa.array(linked), pa.array(n, pa.int32()), pa.array(d, pa.int32()), pa.array(narrow, pa.int32()), changes],
        ["linked", "n_shingles", "n_changes", "narrow", "changes"],
    )


def _enough_left(percent: int) -> Column:
    """Whether texts a and b that first share a change at places at_a and at_b can share enough changes to link.

    Both list their changes in one order, so they share none before and at most the rest of the shorter
    list. With d changes each, they differ in d + d' shingles less twice the shared ones.
    """
    less, more = 100 - percent, 100 + percent
    left = F.least(F.col("d_a") - F.col("at_a"), F.col("d_b") - F.col("at_b"))
    return more * (F.col("d_a") + F.col("d_b") - 2 * left) <= less * (F.col("n_a") + F.col("n_b"))


def _compare(**how: object):
    @arrow_udf("linked boolean, n_shingles int, n_changes int, narrow int, changes array<bigint>")
    def compare(centre: pa.Array, text: pa.Array) -> pa.Array:
        parts = sliced([pa.record_batch([text, centre], ["text", "centre"])])
        return pa.concat_arrays([_differences(part["centre"], part["text"], **how) for part in parts])

    return compare


def _pairs_of_changed(compared: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of texts that share changes against their centre, enough to link, where one does not link to the centre."""
    changes = compared.select(F.col("a").alias("centre"), "b", "linked", "n_shingles", "n_changes", "narrow", F.posexplode("changes").alias("at", "change"))
    is_narrow = F.col("at") < F.col("narrow")
    side = lambda s: [F.col("b").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("n_changes").alias(f"d_{s}"), F.col("at").alias(f"at_{s}")]
    apart = changes.where("NOT linked").select("centre", "change", is_narrow.alias("is_narrow"), *side("a"))
    near = changes.where(is_narrow).select("centre", "change", "linked", *side("b"))
    pairs = apart.join(near, ["centre", "change"]).where("linked AND a != b OR is_narrow AND a < b").where(_enough_left(percent))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def near_copies(docs: DataFrame, percent: int = 85, words: int = SHINGLE, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of docs: its id, n_shingles and component_id.

    Two documents link if their sets of shingles of that many words share at least percent % of their
    union. component_id is the smallest id reachable by links. Null, empty and blank texts
    have no shingles and link with nothing. Repeated rows and rows with a null id keep their
    rows; nulls are no smallest id unless alone. Other columns are ignored.
    """
    spark = docs.sparkSession
    share_library(spark)
    folder = storage.new_run_dir(spark, "near_copies")

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = storage.join(folder, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    plain = docs.select(F.col(id_column).alias("id"), F.hash(F.col(text)).alias("digest"), F.col(text).alias("text"))
    id_type = plain.schema["id"].dataType.simpleString()
    common, level = frequency_levels(plain, words)
    how = {"words": words, "percent": percent, "common": common, "level": level}
    rows = stored(
        map_batches(plain, partial(_signatures, **how), f"id {id_type}, digest int, n_shingles bigint, class bigint, prefix array<bigint>, parities array<bigint>"), "signatures"
    )
    classes = rows.where("n_shingles > 0").groupBy("class")
    met = classes.agg(F.first("prefix").alias("prefix"), F.first("n_shingles").cast("int").alias("size")).select("class", "size", F.explode("prefix").alias("key"))
    sizes = met.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    groups = stored(met.join(sizes, "key"), "groups")

    bits = classes.agg(F.first("n_shingles").alias("size"), F.first("parities").alias("parities"))

    def likely(pairs: DataFrame) -> DataFrame:
        """The distinct pairs (a, b) that do not differ too much to link, going by their parities."""
        a, b = (bits.select(*(F.col(c).alias(f"{c}_{side}" if c != "class" else side) for c in bits.columns)) for side in "ab")
        few = (100 + percent) * _odd_bits(F.col("parities_a"), F.col("parities_b")) <= (100 - percent) * (F.col("size_a") + F.col("size_b"))
        return pairs.distinct().join(a, "a").join(b, "b").where(few).select("a", "b")

    small, large = groups.where(F.col("n") <= SMALL), groups.where(F.col("n") > SMALL)
    a, b = (small.select("key", F.col("class").alias(side), F.col("size").alias(f"size_{side}")) for side in "ab")
    fit = F.lit(100) * F.least("size_a", "size_b") >= F.lit(percent) * F.greatest("size_a", "size_b")
    close = stored(likely(a.join(b, "key").where("a < b").where(fit).select("a", "b")), "close")

    needed = large.select("class").unionAll(close.select("a")).unionAll(close.select("b")).distinct()
    chosen = classes.agg(F.min(F.struct("id", "digest")).alias("one")).join(needed, "class").select("class", "one.*")
    own = [plain["id"].eqNullSafe(chosen["id"]), plain["digest"] == chosen["digest"]]
    others = [f"prefix_{k}" for k in range(1, ORDERS)]
    texts = map_batches(
        plain.join(chosen, own).select("class", "text").dropDuplicates(["class"]), partial(_other_orders, **how),
        "class bigint, text string, n_shingles bigint, " + ", ".join(f"{p} array<bigint>" for p in others),
    )
    texts = stored(texts, "texts")

    def with_texts(pairs: DataFrame) -> DataFrame:
        """Add both texts to pairs (a, b), and whether they can link: they meet under the other orders, and their sizes fit."""
        a, b = (texts.select(*(F.col(c).alias(f"{c}_{side}" if c != "class" else side) for c in texts.columns)) for side in "ab")
        fit = F.lit(100) * F.least("n_shingles_a", "n_shingles_b") >= F.lit(percent) * F.greatest("n_shingles_a", "n_shingles_b")
        for p in others:
            fit &= F.arrays_overlap(f"{p}_a", f"{p}_b")
        return pairs.join(a, "a").join(b, "b").withColumn("can_link", fit)

    compare = _compare(**how)("text_a", "text_b")
    meetings = large.groupBy("class").agg(F.sum("n").alias("meetings"))
    centres = large.join(meetings, "class").groupBy("key").agg(F.max(F.struct("meetings", "class"))["class"].alias("a"))
    spokes = large.join(centres, "key").where("class != a").select("a", F.col("class").alias("b")).distinct()
    compared = stored(with_texts(spokes).select("a", "b", compare.alias("found")).select("a", "b", "found.*"), "compared")

    pairs = likely(_pairs_of_changed(compared, percent))
    pairs = stored(pairs.unionAll(close).distinct(), "pairs")
    checked = stored(with_texts(pairs).where("can_link").select("a", "b", compare["linked"].alias("linked")), "checked")
    part_of = connected_components(compared.where("linked").select("a", "b").unionAll(checked.where("linked").select("a", "b")), "near_copies")

    labelled_rows = rows.join(part_of.withColumnRenamed("node", "class"), "class", "left").select(
        "id", "n_shingles", F.coalesce("component", "class").alias("part")
    )
    least = labelled_rows.where("n_shingles > 0").groupBy("part").agg(F.min("id").alias("component_id"))
    return labelled_rows.join(least, "part", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    )
