"""Compression of vectors to one small code per part, in whole numbers throughout.

Components become integers, and vectors are cut into parts. Each part has a
codebook, and a part's code is its nearest entry. A block of vectors keeps, for
each dimension, a dictionary of the distinct integers it holds and their codes.
Distances then need no arithmetic per vector: the squared difference of every
dictionary value to every entry is tabulated once, and a part's distances are
sums of table rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .lookup import attach

SCALE = 4096
BLOCK = 4096  # vectors


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * vectors.astype(np.float64)).astype(np.int64)


class Codebooks:
    """``entries`` for each part, all in one matrix: a row per entry, a column per dimension."""

    def __init__(self, entries: np.ndarray, parts: int):
        self.entries = entries
        self.cuts = np.arange(parts + 1) * entries.shape[1] // parts

    def assign(self, values: list[np.ndarray], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part of each vector, the first of equals, and the squared distance to it."""
        nearest, distance = [], []
        for low, high in zip(self.cuts, self.cuts[1:]):
            total = np.zeros((codes.shape[1], len(self.entries)), np.int64)
            for d in range(low, high):
                total += ((values[d][:, None] - self.entries[:, d]) ** 2)[codes[d]]
            nearest.append(total.argmin(axis=1))
            distance.append(total.min(axis=1))
        return np.array(nearest), np.array(distance)

    def digest(self) -> str:
        parts = [self.entries[:, low:high].ravel() for low, high in zip(self.cuts, self.cuts[1:])]
        return hashlib.sha256(",".join(map(str, np.concatenate(parts).tolist())).encode()).hexdigest()


def encode_values(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Blocks of vectors: ids and labels as they are, per dimension its distinct integers and each vector's place among them."""
    label = vectors.schema["label"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                own = batch.slice(at, BLOCK)
                rows = whole_numbers(own.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions))
                found = [np.unique(column, return_inverse=True) for column in rows.T]
                sizes = np.array([len(values) for values, _ in found])
                lists = [own.column("vec_id"), own.column("label"), sizes, np.concatenate([values for values, _ in found])]
                columns = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)) for x in lists]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([np.array([codes for _, codes in found], np.uint16).tobytes()])], ["vec_ids", "labels", "sizes", "values", "codes"])

    return vectors.mapInArrow(run, f"vec_ids array<long>, labels array<{label}>, sizes array<long>, values array<long>, codes binary")


def read_block(batch: pa.RecordBatch, row: int) -> tuple[list[np.ndarray], np.ndarray]:
    sizes, values = (batch.column(name)[row].values.to_numpy() for name in ("sizes", "values"))
    return np.split(values, np.cumsum(sizes)[:-1]), np.frombuffer(batch.column("codes")[row].as_py(), np.uint16).reshape(len(sizes), -1)


def improve(blocks: DataFrame, books: Codebooks) -> Codebooks:
    """Move each entry to the mean of the parts nearest to it, rounded down; entries without parts stay."""
    parts, (entries, dimensions) = len(books.cuts) - 1, books.entries.shape
    shared = blocks.sparkSession.sparkContext.broadcast(books)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((entries, dimensions), np.int64), np.zeros((entries, parts), np.int64)
        for batch in batches:
            for row in range(len(batch)):
                values, codes = read_block(batch, row)
                nearest, _ = shared.value.assign(values, codes)
                for part, (low, high) in enumerate(zip(shared.value.cuts, shared.value.cuts[1:])):
                    count[:, part] += np.bincount(nearest[part], minlength=entries)
                    for d in range(low, high):  # how often each entry meets each value of the dictionary
                        met = np.bincount(nearest[part] * len(values[d]) + codes[d], minlength=entries * len(values[d]))
                        total[:, d] += met.reshape(entries, -1) @ values[d]
        sums = np.concatenate((total.ravel(), count.ravel()))
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums[place])], ["place", "amount"])

    sums = np.zeros(entries * (dimensions + parts), np.int64)
    for row in blocks.select("sizes", "values", "codes").mapInArrow(add, "place long, amount long").groupBy("place").agg(F.sum("amount").alias("amount")).collect():
        sums[row.place] = row.amount
    total, count = sums[: entries * dimensions].reshape(entries, dimensions), sums[entries * dimensions :].reshape(entries, parts)
    count = np.repeat(count, np.diff(books.cuts), axis=1)
    return Codebooks(np.where(count > 0, total // np.maximum(count, 1), books.entries), parts)


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """Each vector's code, two hex digits a part, and its squared error; the error summed over equal labels; a digest of the codebooks.

    Takes ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Components are multiplied by 4096 and rounded down. The codebooks start as
    the vectors with the smallest ids (as many as there are, if fewer than
    ``entries``) and improve in ``rounds`` rounds over all vectors. Vectors that
    are null or hold a null, infinite or undefined component are left out, as
    are those whose length differs from that of the first one. Repeated rows
    count each. Null labels are one label. Components must lie within +-2**17,
    so that sums of squares fit into 64 bits; others are left out too.
    """
    usable = vectors.filter(F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) > 2**17)))
    usable = usable.select(F.col("vec_id").cast("long"), "embedding", "label")
    start = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding")
    dimensions = len((start.first() or [0, []])[1])
    usable = usable.filter(F.size("embedding") == dimensions)
    first = start.filter(F.size("embedding") == dimensions).limit(entries).collect()
    books = Codebooks(whole_numbers(np.array([row.embedding for row in first]).reshape(len(first), dimensions)), parts)
    blocks = materialize(encode_values(usable, dimensions), "values")
    for _ in range(rounds if first else 0):
        books = improve(blocks, books)
    shared, digest = blocks.sparkSession.sparkContext.broadcast(books), books.digest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = np.array([f"{i:02x}" for i in range(256)])
        for batch in batches:
            for row in range(len(batch)):
                nearest, distance = shared.value.assign(*read_block(batch, row))
                codes = ["".join(x) for x in digits[nearest.T].tolist()]
                yield pa.RecordBatch.from_arrays([batch.column("vec_ids")[row].values, batch.column("labels")[row].values, pa.array(codes, pa.string()), pa.array(distance.sum(axis=0))], ["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    # A struct equals another one also where both hold null.
    coded = materialize(blocks.mapInArrow(encode, f"vec_id long, label {label}, code string, error long").withColumn("group", F.struct("label")), "coded")
    sums = coded.groupBy("group").agg(F.sum("error").alias("label_error"))
    return attach(coded, sums, "group").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
