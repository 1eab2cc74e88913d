"""Pairwise work inside groups of any size, and connected components, without a large group in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize


def block_pairs(rows: DataFrame, group: str, member: str, block: int) -> DataFrame:
    """Give rows a column ``task`` so that any two members of a group share a task, none larger than about two blocks.

    A group of up to ``block`` rows is one task. A larger one is split into
    blocks by a hash of the member; each pair of blocks is a task.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / F.lit(block)).cast("int")
    own = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    paired = rows.join(sizes, group).withColumn("blocks", blocks).withColumn("own", own)
    paired = paired.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    task = F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))
    return paired.select(*rows.columns, task.alias("task"))


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Tables that hold groups completely, from batches that are sorted by the group's column."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(column).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or keys[0] != held[-1].column(column)[-1].as_py()):
            first = int(np.searchsorted(keys, held[-1].column(column)[-1].as_py(), side="right")) if keys[0] == held[-1].column(column)[-1].as_py() else 0
            yield pa.Table.from_batches([*held, batch.slice(0, first)])
            held = []
            if cut > first:
                yield pa.Table.from_batches([batch.slice(first, cut - first)])
            batch = batch.slice(max(cut, first))
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
            batch = batch.slice(cut)
        if len(batch):
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1 and links a-b, the smallest node that each can reach."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            break
    return label


def connect(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): each node but the smallest of its component, with that smallest one as ``root``.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    Each step keeps components and shortens paths, so the number of rounds
    grows with the logarithm of the longest path.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))

    edges, mark = links.filter("a != b").select("a", "b").distinct(), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(smallest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        joined = down.join(smallest(down), "a")
        smaller = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = materialize(smaller.filter("a != b").distinct(), "links")
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if found == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = found
