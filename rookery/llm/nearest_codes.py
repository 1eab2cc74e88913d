"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is the signs of a vector's components. Each task indexes its share of
the codes by 16-bit segments. For a query it looks up segments that differ in
0, 1, 2, ... bits. With all m segments searched up to r bits, every code within
m * (r + 1) - 1 bits has been seen, so the search ends as soon as the k-th
verified distance is within that bound. The best k of all tasks are the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_BITS = 16


@lru_cache(maxsize=None)
def flips(bits: int) -> np.ndarray:
    """All segment values with exactly this many bits set."""
    return np.array([sum(1 << place for place in chosen) for chosen in combinations(range(SEGMENT_BITS), bits)], dtype=np.int64)


class SegmentIndex:
    """Codes (rows of 16-bit segments) with one lookup table per segment."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(column, kind="stable") for column in codes.T]
        self.bounds = [np.searchsorted(column[order], np.arange((1 << SEGMENT_BITS) + 1)) for column, order in zip(codes.T, self.order)]

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of all codes up to the k-th smallest distance, ties included."""
        k, seen = min(k, len(self.codes)), np.zeros(len(self.codes), bool)
        for radius in range(SEGMENT_BITS + 1):
            for segment, (order, bounds) in enumerate(zip(self.order, self.bounds)):
                values = int(query[segment]) ^ flips(radius)
                begin, size = bounds[values], bounds[values + 1] - bounds[values]
                begin, size = begin[size > 0], size[size > 0]
                seen[order[np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())]] = True
            found = np.flatnonzero(seen)
            if len(found) >= k:
                distance = np.bitwise_count(self.codes[found] ^ query).sum(axis=1)
                last = np.partition(distance, k - 1)[k - 1] if k else 0
                if last < len(query) * (radius + 1) or radius == SEGMENT_BITS:
                    return found[distance <= last], distance[distance <= last]
        return np.zeros(0, int), np.zeros(0, int)


def encode(vectors: DataFrame, width: int) -> DataFrame:
    """vec_id and code: the sign of each component as a bit, filled to whole segments."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.zeros((len(batch), -(-width // SEGMENT_BITS) * SEGMENT_BITS), bool)
            for i, vector in enumerate(batch.column("embedding").to_pylist()):
                bits[i, : len(vector)] = [x is not None and x > 0 for x in vector]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([x.tobytes() for x in np.packbits(bits, axis=1)], pa.binary())], ["vec_id", "code"])

    return vectors.mapInArrow(run, "vec_id long, code binary")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, query_block: int = 200_000) -> DataFrame:
    """The ``k`` nearest other vectors of each query by Hamming distance, ties by vec_id.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Rows without
    id or embedding are left out; missing components count as not positive.
    Repeated rows are neighbours of their own. Queries go to the tasks in
    blocks of about ``query_block`` codes, which bounds what is broadcast.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query")).filter("vec_id IS NOT NULL AND embedding IS NOT NULL")
    width, n_queries = vectors.agg(F.max(F.size("embedding")), F.count_if("is_query")).first()
    codes = encode(vectors.select("vec_id", "embedding"), width or 1)
    queries = encode(vectors.filter("is_query").select("vec_id", "embedding"), width or 1).distinct()
    blocks, out = max(1, -(-n_queries // query_block)), None
    for block in range(blocks):
        asked = spark.sparkContext.broadcast([(row.vec_id, row.code) for row in queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()])

        def search(batches: Iterator[pa.RecordBatch], asked=asked) -> Iterator[pa.RecordBatch]:
            held = [batch for batch in batches if len(batch)]
            if not held or not asked.value:
                return
            table = pa.Table.from_batches(held)
            ids = table.column("vec_id").to_numpy()
            index = SegmentIndex(np.frombuffer(b"".join(table.column("code").to_pylist()), np.uint16).reshape(len(ids), -1))
            for vec_id, code in asked.value:
                places, distances = index.nearest(np.frombuffer(code, np.uint16), k + 1 + np.count_nonzero(ids == vec_id))
                others = ids[places] != vec_id
                near, distances = ids[places][others], distances[others]
                best = np.lexsort((near, distances))[:k]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(best), vec_id)), pa.array(near[best]), pa.array(distances[best].astype(np.int32))], ["query_id", "vec_id", "distance"])

        found = codes.mapInArrow(search, "query_id long, vec_id long, distance int")
        out = found if out is None else out.unionByName(found)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
    return out.withColumn("rank", rank).filter(F.col("rank") <= k)
