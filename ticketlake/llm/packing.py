"""Pack tokenised documents into sequences of a fixed capacity by bulk-synchronous best fit.

Pieces and gaps are kept in order of size. In each step all pieces of the next size,
longest first, go to their successors among the gaps (the smallest gaps that hold
them); pieces that want the same gap are told apart by their rank among pieces of
their size; the gaps shrink and the next step follows.

Pieces of one size are alike, so the sorted lists are runs: how many pieces, or
sequences, of each size there are. That is at most one number per token of capacity,
however large the table is. The cluster counts the pieces, ranks them and looks up
their places; only the runs are matched on the driver.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.llm.encoding import ByteEncoder, encoder
from ticketlake.llm.words import map_batches, sliced, texts_of

#: Parts in which the pieces of one length are ranked.
RANK_PARTS = 512


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, separator: int = 0, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode each text, end it with the separator id and cut it where it exceeds capacity.

    Returns per piece: the id, piece (from 0), start (tokens of the document before it),
    length, and ids (little-endian unsigned 32-bit numbers). All pieces of a cut document
    but its first hold capacity tokens. A null or empty text is a piece with the separator
    alone. Repeated rows and null ids each give their pieces. Other columns are ignored.
    """
    definition = Path(tokenizer_file).read_bytes()
    id_type = docs.schema[id_column].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of = encoder(ByteEncoder, definition)
        for batch in sliced(batches):
            ids, first = tokens_of.encode(texts_of(batch["text"]))
            rows = np.arange(batch.num_rows)
            sizes = np.diff(first) + 1
            all_ids = np.full(len(ids) + len(rows), separator, "<u4")
            all_ids[np.arange(len(ids)) + np.repeat(rows, sizes - 1)] = ids
            pieces = -(-sizes // capacity)
            doc = np.repeat(rows, pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            head = (sizes - (pieces - 1) * capacity)[doc]
            start = np.where(piece == 0, 0, head + (piece - 1) * capacity)
            length = np.where(piece == 0, head, capacity)
            ends = np.append(0, np.cumsum(length) * 4).astype(np.int32)
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array(doc)),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(all_ids)]),
                ],
                [id_column, "piece", "start", "length", "ids"],
            )

    return map_batches(
        docs.select(F.col(id_column), F.col(text).alias("text")), cut, f"`{id_column}` {id_type}, piece int, start bigint, length bigint, ids binary"
    )


def match_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest pieces first, over the number of pieces of each length.

    Returns places: (length, first rank, number of pieces, first sequence, pieces in each
    sequence, offset of the first of them there). The sequences of a place are neighbours.
    """
    places = []
    gaps: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)  # size: (first sequence, sequences)
    sizes: list[int] = []  # of gaps, in order
    opened = 0

    def leave(size: int, first: int, many: int) -> None:
        if size and many:
            if not gaps[size]:
                bisect.insort(sizes, size)
            gaps[size].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                size = sizes[at]
                first, many = gaps[size].pop()
                if not gaps[size]:
                    sizes.pop(at)
            else:
                size, first, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            each = size // length
            full = min(many, left // each)
            if full:
                places.append((length, rank, full * each, first, each, capacity - size))
                leave(size - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if left and full < many:  # fewer than one sequence would take
                places.append((length, rank, left, first + full, left, capacity - size))
                leave(size - left * length, first + full, 1)
                full, left = full + 1, 0
            leave(size, first + full, many - full)
    return places


def pack(pieces: DataFrame, capacity: int = 2048, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add sequence_id and offset to pieces, which have a length of 1 to capacity.

    The pieces of a sequence lie one after the other from offset 0. order: columns that
    tell pieces apart. pieces is read several times, so let it be a stored table. An empty
    table stays empty; equal rows get places of their own.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    places = pieces.sparkSession.createDataFrame(
        match_runs(counts, capacity),
        "place_length bigint, first_rank bigint, n_pieces bigint, first_sequence bigint, each bigint, first_offset bigint",
    )

    parted = pieces.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(RANK_PARTS)))
    before = (
        parted.groupBy(F.col("length").alias("_length"), F.col("_part").alias("_of_part"))
        .count()
        .withColumn("_before", F.sum("count").over(Window.partitionBy("_length").orderBy("_of_part")) - F.col("count"))
        .drop("count")
    )
    in_part = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*order)) - 1
    ranked = parted.withColumn("_rank", in_part).join(
        before, (F.col("length") == F.col("_length")) & (F.col("_part") == F.col("_of_part"))
    ).withColumn("_rank", F.col("_rank") + F.col("_before"))
    nth = F.col("_rank") - F.col("first_rank")
    return ranked.join(
        F.broadcast(places),  # a few rows for each length up to capacity
        (F.col("length") == F.col("place_length")) & (nth >= 0) & (nth < F.col("n_pieces")),
    ).select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("each") * F.col("length")).cast("long").alias("offset"),
    )
