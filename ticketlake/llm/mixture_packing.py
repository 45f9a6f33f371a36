"""Pack tokenised documents into sequences whose tokens keep a target mixture of sources.

Deficit round-robin: every source has a queue of packets, which are stretches of a document.
In each round, a window of one sequence's tokens is shared out: a queue's deficit grows by its
share of the window, and it hands over its next packets as long as the deficit covers them.
What is left of the deficit goes into the next round.

A queue that has handed over `end` tokens with a packet must have been given that much by
then, so the packet's round is `end` over the queue's share of a window, rounded up. Running
totals over the sorted table thus give every packet its round, with the deficits carried over
windows and partitions alike. The packets in order of their rounds are one stream of tokens,
which is cut into sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.llm.encoding import ByteEncoder, encoder
from ticketlake.llm.words import map_batches, sliced, texts_of
from ticketlake.plans import storage


def _packets(docs: DataFrame, tokenizer_file: str, longest: int, separator: int) -> DataFrame:
    """Encode docs (row, id, queue, text) and cut each document into packets of at most longest tokens."""
    definition = Path(tokenizer_file).read_bytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of = encoder(ByteEncoder, definition)
        for batch in sliced(batches):
            ids, first = tokens_of.encode(texts_of(batch["text"]))
            ended = np.insert(ids.astype("<u4"), first[1:], separator)
            sizes = np.diff(first) + 1
            many = -(-sizes // longest)
            doc = np.repeat(np.arange(batch.num_rows), many)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(many) - many, many)) * longest
            length = np.minimum(sizes[doc] - start, longest)
            ends = np.append(0, np.cumsum(length) * 4).astype(np.int32)
            yield pa.record_batch(
                [
                    *(batch[c].take(pa.array(doc)) for c in ("row", "id", "queue")),
                    pa.array(sizes[doc]),
                    pa.array(start),
                    pa.array(length),
                    pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ended)]),
                ],
                ["row", "id", "queue", "doc_tokens", "start", "length", "ids"],
            )

    id_type = docs.schema["id"].dataType.simpleString()
    return map_batches(docs, cut, f"row bigint, id {id_type}, queue string, doc_tokens bigint, start bigint, length bigint, ids binary")


def running_total(rows: DataFrame, order: list[str | Column], size: str, out: str) -> DataFrame:
    """rows with a column out: the sum of size over all rows before this one in the given order.

    The table is sorted by range, so that no task holds more than its share of it; each task
    adds up its own rows, and one number per task carries the total on. rows is read twice
    and must be a stored table.
    """
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = batch[size].to_numpy()
            ends = total + np.cumsum(sizes)
            yield pa.record_batch(
                [*batch.columns, pa.array(ends - sizes), pa.array(np.full(len(sizes), task, np.int32))], [*batch.schema.names, "_in_task", "_task"]
            )
            total = int(ends[-1]) if len(ends) else total

    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    added = storage.stored(map_batches(ordered, add_up, f"{fields}, _in_task bigint, _task int"), "running_total")
    tasks = added.groupBy("_task").agg(F.sum(size).alias("_n"))
    before = tasks.select("_task", (F.sum("_n").over(Window.orderBy("_task")) - F.col("_n")).alias("_before"))
    return added.join(F.broadcast(before), "_task").select(  # one row per task of the sort
        *rows.columns, (F.col("_before") + F.col("_in_task")).alias(out)
    )


def pack_mixture(
    docs: DataFrame,
    tokenizer_file: str,
    shares: dict[str, float] | None = None,
    capacity: int = 1024,
    longest: int | None = None,
    separator: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Encode each text, end it with the separator id and pack all of them into sequences of capacity tokens.

    shares: target proportion of tokens by source (any positive scale). By default each source
    has its share of the whole table, so that the mixture is the same from the first sequence
    to the last. Once a source has no more documents, the others share its part. Sources that
    shares does not name follow when all others are packed, in the table's own proportions.
    longest: tokens that a document may hand over at once, capacity by default. After each
    packet, a source has handed over at most longest tokens less than its shares so far.

    Returns per piece: the id, start (tokens of the document before it), length, ids
    (little-endian unsigned 32-bit numbers), doc_tokens (of the whole document with its
    separator), sequence_id and offset. Sequences are full; what is left in the end goes into
    sequences whose lengths are different powers of two, so none needs padding.

    A null or empty text is a piece with the separator alone. Null and empty sources are one
    source. Repeated rows and null ids each give their pieces. An empty table gives none.
    Other columns are ignored. Documents of a source follow each other in an order that
    depends on a hash of their ids.
    """
    longest = longest or capacity
    if capacity & (capacity - 1) or longest < 1:
        raise ValueError("capacity must be a power of two, and longest at least 1")
    if shares is not None and not all(share > 0 for share in shares.values()):
        raise ValueError("shares must be positive")
    spark = docs.sparkSession
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("id"),
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("queue"),
        F.col(text).alias("text"),
    )
    stored = storage.new_run_dir(spark, "mixture_packets")
    _packets(rows, tokenizer_file, longest, separator).write.option("compression", "zstd").parquet(stored)  # ids take half the space
    packets = spark.read.parquet(stored)

    queued = packets.select("row", "start", "length", "queue", F.xxhash64("id").alias("turn"))
    queued = running_total(queued, ["queue", "turn", "row", "start"], "length", "place")
    queues = queued.groupBy("queue").agg(F.min("place").alias("first"), F.sum("length").alias("tokens"))
    total = queues.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    in_table = F.col("tokens") / total
    if shares is None:
        queues = queues.select("queue", "first", in_table.alias("share"), F.lit(False).alias("unnamed"))
    else:
        whole = sum(shares.values())
        named = spark.createDataFrame([(name or "", share / whole) for name, share in shares.items()], "queue string, target double")
        queues = queues.join(named, "queue", "left").select(
            "queue", "first", F.coalesce("target", in_table).alias("share"), F.col("target").isNull().alias("unnamed")
        )
    handed_over = F.col("place") - F.col("first") + F.col("length")
    rounds = storage.stored(
        queued.join(queues, "queue").select(
            "row", "start", "length", "place", "unnamed", F.ceil(handed_over / (F.col("share") * capacity)).alias("round")
        ),
        "mixture_rounds",
    )
    stream = running_total(rounds, ["unnamed", "round", "place"], "length", "at").select("row", "start", "at")

    rest = total % capacity
    sizes = [1 << bit for bit in range(capacity.bit_length() - 1, -1, -1) if rest >> bit & 1]
    begins = [int(total - rest + sum(sizes[:i])) for i in range(len(sizes) + 1)]  # of the last, shorter sequences
    end = F.col("at") + F.col("length")
    next_full = (F.floor(F.col("at") / capacity) + 1) * capacity
    borders = F.array(*[next_full + i * capacity for i in range(-(-longest // capacity))], *map(F.lit, begins))
    inside = F.array_sort(F.array_distinct(F.filter(borders, lambda b: (b > F.col("at")) & (b < end))))
    cuts = F.concat(F.array("at"), inside, F.array(end))
    pieces = F.transform(F.sequence(F.lit(1), F.size("cuts") - 1), lambda i: F.struct(
        F.element_at("cuts", i).alias("from"), F.element_at("cuts", i + 1).alias("to")
    ))
    cut = packets.join(stream, ["row", "start"]).withColumn("cuts", cuts).withColumn("piece", F.explode(pieces))
    skipped, length = F.col("piece.from") - F.col("at"), F.col("piece.to") - F.col("piece.from")
    sequence, offset = F.floor(F.col("piece.from") / capacity), F.col("piece.from") % capacity
    for i, begin in enumerate(begins[:-1]):
        last = F.col("piece.from") >= begin
        sequence = F.when(last, (total - rest) // capacity + i).otherwise(sequence)
        offset = F.when(last, F.col("piece.from") - begin).otherwise(offset)
    return cut.select(
        F.col("id").alias(id_column),
        (F.col("start") + skipped).alias("start"),
        length.alias("length"),
        F.substring("ids", (4 * skipped + 1).cast("int"), (4 * length).cast("int")).alias("ids"),
        "doc_tokens",
        sequence.cast("long").alias("sequence_id"),
        offset.cast("long").alias("offset"),
    )
