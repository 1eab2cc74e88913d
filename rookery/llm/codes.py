"""Token files with directly addressable codes: any token can be read without decoding a block.

An id is split into chunks of eight bits. Level 0 holds the lowest chunk of
every id, level 1 the next chunk of those ids that have one, and so on. A
bitmap per level marks the ids that continue, and a rank directory counts the
marks before each 64-bit word, so the place of an id's next chunk is one lookup
and one population count away.

The files are Parquet, one row per segment of consecutive documents, so a
reader prunes to the segments it needs and any shared store serves them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .texts import slices
from .tokens import encoder

END_ID = 0
SEGMENT_TOKENS = 1 << 20
LEVEL = "array<struct<chunks: binary, marks: binary, ranks: binary>>"
SEGMENTS = f"part int, segment int, first_in_part long, n_tokens long, doc_ids array<long>, lengths array<long>, levels {LEVEL}"


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of an array of ids."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        words = np.zeros(len(rest) // 64 + 1, dtype="<u8")
        packed = np.packbits(more, bitorder="little")
        words.view(np.uint8)[: len(packed)] = packed
        ranks = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1])).astype("<u4")
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "marks": words.tobytes(), "ranks": ranks.tobytes()})
        if not more.any():
            return levels
        rest = rest[more] >> np.uint32(8)


class Codes:
    """Read ids at any positions from packed levels."""

    def __init__(self, levels: list[dict[str, bytes]]):
        self.levels = [(np.frombuffer(x["chunks"], np.uint8), np.frombuffer(x["marks"], "<u8"), np.frombuffer(x["ranks"], "<u4")) for x in levels]

    def at(self, positions: np.ndarray) -> np.ndarray:
        out = np.zeros(len(positions), dtype=np.uint32)
        which, places = np.arange(len(positions)), np.asarray(positions, dtype=np.int64)
        for depth, (chunks, marks, ranks) in enumerate(self.levels):
            out[which] |= chunks[places].astype(np.uint32) << np.uint32(8 * depth)
            word, bit = places >> 6, (places & 63).astype(np.uint64)
            more = (marks[word] >> bit) & np.uint64(1) == 1
            below = marks[word] & ((np.uint64(1) << bit) - np.uint64(1))
            which, places = which[more], (ranks[word] + np.bitwise_count(below))[more].astype(np.int64)
        return out

    def between(self, first: int, last: int) -> np.ndarray:
        """The ids from place ``first`` up to ``last``: their chunks stand side by side in every level."""
        out = np.zeros(last - first, dtype=np.uint32)
        which: np.ndarray | slice = slice(None)
        for depth, (chunks, marks, ranks) in enumerate(self.levels):
            out[which] |= chunks[first:last].astype(np.uint32) << np.uint32(8 * depth)
            word = first >> 6
            bits = np.unpackbits(marks[word : (last >> 6) + 1].view(np.uint8), bitorder="little")
            before, own = np.split(bits[: last - (word << 6)], [first & 63])
            more = np.flatnonzero(own)
            if not len(more):
                break
            which = more if depth == 0 else which[more]
            first = int(ranks[word]) + int(before.sum())
            last = first + len(more)
        return out


def write_codes(docs: DataFrame, path: str, definition: str, segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Encode every whole text and write the ids to ``path`` in ascending doc_id order.

    Takes ``doc_id`` and ``text``; other columns are ignored. A null or empty
    text is its end id alone. Rows with a null doc_id come first, and rows with
    equal ids stay apart, next to each other. An empty table writes no segment.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode_texts, part, end = encoder(definition), TaskContext.get().partitionId(), np.array([END_ID], "<u4").tobytes()
        segment, first = 0, 0
        doc_ids: list[int | None] = []
        texts: list[bytes] = []

        def flush() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            row = {"part": part, "segment": segment, "first_in_part": first, "n_tokens": len(ids), "doc_ids": doc_ids,
                   "lengths": [len(x) // 4 for x in texts], "levels": pack(ids)}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        held = 0
        for batch in slices(batches):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode_texts(batch.column("text").to_pylist())):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                held += len(texts[-1]) // 4
                if held >= segment_tokens:
                    yield flush()
                    segment, first, held, doc_ids, texts = segment + 1, first + held, 0, [], []
        if texts:
            yield flush()

    level = pa.struct([("chunks", pa.binary()), ("marks", pa.binary()), ("ranks", pa.binary())])
    schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("first_in_part", pa.int64()), ("n_tokens", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("levels", pa.list_(level))])
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SEGMENTS).write.parquet(path)


def open_codes(spark: SparkSession, path: str) -> DataFrame:
    """The segments at ``path``, each with the number of ids in all documents before it (``start``)."""
    segments = spark.read.schema(SEGMENTS).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written file
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    parts = parts.select("part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("before_part"))
    # The segments hold all the ids, so they stay where they are; the other side has one row per written file.
    return segments.join(F.broadcast(parts), "part").withColumn("start", F.col("before_part") + F.col("first_in_part")).drop("before_part")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document read back from the files: its place, its number of ids and their checksum."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = Codes(row["levels"]).between(0, row["n_tokens"]).astype("<u4", copy=False)
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"], pa.int64()), pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64())],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    return open_codes(spark, path).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_range(spark: SparkSession, path: str, first: int, last: int) -> DataFrame:
    """The tokens at places ``first`` to ``last`` (exclusive) of the whole corpus, decoding only those."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                places = np.arange(max(first, row["start"]), min(last, row["start"] + row["n_tokens"]))
                ids = Codes(row["levels"]).between(int(places[0] - row["start"]), int(places[-1] - row["start"]) + 1)
                yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(ids.astype(np.int64))], ["place", "token_id"])

    there = open_codes(spark, path).filter((F.col("start") < last) & (F.col("start") + F.col("n_tokens") > first))
    return there.mapInArrow(decode, "place long, token_id long")
