"""Classes of near-duplicate documents by ProbMinHash, banding and exact verification.

Every distinct shingle of a text is a Poisson process whose rate is its weight.
Its arrivals hit random registers; a register keeps the shingle that came
first. Two texts agree in a register with the probability Jaccard similarity of
their weighted shingles. A process stops as soon as its next arrival is later
than every register of its text, so long texts need about one arrival per
shingle. Repeats of a shingle add the logarithm of their number to its weight.
A second signature gives all shingles the same weight, so that a text still meets
its copy when only one of them repeats passages.

Texts that agree in a band of registers of either signature are compared by both,
and what one of them finds likely by the exact Jaccard similarity of their shingle sets.
Copies with the same words count as one text until the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .groups import block_pairs, connect, smallest_reachable, whole_groups
from .texts import MULTIPLIER, mix, shingles, slices, text_bytes, words

BAND_ROWS, BANDS = 5, 25
REGISTERS = BAND_ROWS * BANDS
# With equal weights, a pair at the threshold stays below its estimate minus this once in a hundred thousand times.
MARGIN = 0.15


def first_arrivals(items: np.ndarray, weights: np.ndarray, text: np.ndarray, n: int, registers: int = REGISTERS) -> np.ndarray:
    """The signatures of ``n`` texts: for each register the item whose arrival came first, 0 without items."""
    times, kept = np.full(n * registers, np.inf), np.zeros(n * registers, np.uint64)
    latest = np.full(n, np.inf)
    clock, number = np.zeros(len(items)), 0
    while len(items):
        number += 1
        draw = mix(items + np.uint64(number * MULTIPLIER % (1 << 64)))
        clock = clock - np.log1p(-((draw >> np.uint64(24)) / float(1 << 40))) / weights
        place = text * registers + ((draw & np.uint64(0xFFFFFF)) * np.uint64(registers) >> np.uint64(24)).astype(np.int64)
        np.minimum.at(times, place, clock)
        won = clock == times[place]
        kept[place[won]] = items[won]
        live = np.unique(text)
        latest[live] = times.reshape(n, registers)[live].max(axis=1)
        on = clock < latest[text]
        items, weights, text, clock = items[on], weights[on], text[on], clock[on]
    return kept.reshape(n, registers)


def both_signatures(items: np.ndarray, weights: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """The signatures of ``n`` texts by weight and, behind them, with equal weights; they differ only where a text repeats shingles."""
    weighted = first_arrivals(items, weights, text, n)
    equal, repeating = weighted.copy(), np.unique(text[weights > 1])
    own = np.isin(text, repeating)
    equal[repeating] = first_arrivals(items[own], np.ones(own.sum()), np.searchsorted(repeating, text[own]), len(repeating))
    return np.hstack((weighted, equal))


def binaries(rows: np.ndarray) -> pa.Array:
    """A binary column with the bytes of each row of a matrix."""
    rows = np.ascontiguousarray(rows)
    width = rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer((np.arange(len(rows) + 1) * width).astype(np.int32)), pa.py_buffer(rows)])


def sign(docs: DataFrame, width: int) -> DataFrame:
    """Per row: a hash of its text, a key of its word sequence, band keys, one byte of each register of both signatures, and its set of shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n = len(batch)
            hashes, _, _, first = words(*text_bytes(batch.column("text")))
            text = np.repeat(np.arange(n), np.diff(first))
            place = np.arange(len(hashes), dtype=np.uint64) - first[text].astype(np.uint64)
            node = np.zeros((n, 2), np.uint64)
            for k in range(2):
                np.add.at(node[:, k], text, mix(hashes + place * np.uint64(MULTIPLIER) + np.uint64(k)))
            items, text = shingles(hashes, first, width)
            order = np.lexsort((items, text))
            items, text = items[order], text[order]
            new = np.ones(len(items), bool)
            new[1:] = (items[1:] != items[:-1]) | (text[1:] != text[:-1])
            start = np.flatnonzero(new)
            weights = 1 + np.log(np.diff(start, append=len(items)))
            items, text = items[start], text[start]
            signature = both_signatures(items, weights, text, n)
            bands = np.zeros((n, 2 * BANDS), np.uint64)
            for k in range(BAND_ROWS):
                bands = bands * np.uint64(MULTIPLIER) + signature[:, k::BAND_ROWS]
            bands = mix(bands + np.tile(np.arange(BANDS, dtype=np.uint64), 2))
            ends = np.searchsorted(text, np.arange(n + 1))
            use = np.repeat(np.diff(ends)[:, None] > 0, 2 * BANDS, axis=1)
            use[:, BANDS:] &= bands[:, BANDS:] != bands[:, :BANDS]  # a band that both signatures share counts once
            keys = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(use.sum(axis=1)))).astype(np.int32)), pa.array(bands[use].view(np.int64)))
            sets = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer((items >> np.uint64(32)).astype(np.uint32))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), binaries(node), keys, binaries(signature.astype(np.uint8)), sets], ["doc_id", "text_hash", "node", "bands", "signature", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")).mapInArrow(run, "doc_id long, text_hash long, node binary, bands array<long>, signature binary, shingles binary")


def likely_links(signed: DataFrame, threshold: float, block: int) -> DataFrame:
    """Links between texts that share a band and that agree in about ``threshold`` of the registers of either signature."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            table = table.combine_chunks()
            task, nodes = table.column("task").to_numpy(), table.column("node").combine_chunks()
            marks = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, 2, REGISTERS)
            end = np.searchsorted(task, task, side="right")
            a_found, b_found, row = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
            while row < len(task):  # as many rows at once as give about a hundred thousand pairs
                pairs = np.cumsum(end[row:] - np.arange(row, len(task)) - 1)
                last = row + max(1, int(np.searchsorted(pairs, 100_000)))
                count = end[row:last] - np.arange(row, min(last, len(task))) - 1
                a = np.repeat(np.arange(row, row + len(count)), count)
                b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count)
                alike = (marks[a] == marks[b]).mean(axis=2).max(axis=1) >= threshold
                a_found.append(a[alike])
                b_found.append(b[alike])
                row = last
            label = smallest_reachable(len(task), np.concatenate(a_found), np.concatenate(b_found))
            linked = np.flatnonzero(label != np.arange(len(task)))
            yield pa.RecordBatch.from_arrays([nodes.take(pa.array(linked)), nodes.take(pa.array(label[linked]))], ["a", "b"])

    nodes = signed.groupBy("node").agg(F.first("bands").alias("bands"), F.first("signature").alias("signature"))
    keys = nodes.select("node", F.explode("bands").alias("key"))
    tasks = block_pairs(keys, "key", "node", block).select("task", "node").join(nodes.select("node", "signature"), "node")
    return tasks.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "a binary, b binary")


def verified_links(signed: DataFrame, groups: DataFrame, threshold: float, block: int) -> DataFrame:
    """Links between texts of a group whose shingle sets have a Jaccard similarity of at least ``threshold``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            task = table.column("task").to_numpy()
            nodes, sets = table.column("node").to_pylist(), table.column("shingles").to_pylist()
            first = np.flatnonzero(np.concatenate(([True], task[1:] != task[:-1])))
            a_out, b_out = [], []
            for begin, end in zip(first, [*first[1:], len(task)]):
                own = [np.unique(np.frombuffer(x, np.uint32)) for x in sets[begin:end]]
                size = np.array([len(x) for x in own])
                shared = overlaps(own)
                a, b = np.nonzero(np.triu(shared >= threshold * (size[:, None] + size - shared) - 1e-6, 1))
                label = smallest_reachable(len(own), a, b)
                linked = np.flatnonzero(label != np.arange(len(own)))
                a_out += [nodes[begin + i] for i in linked]
                b_out += [nodes[begin + i] for i in label[linked]]
            yield pa.RecordBatch.from_arrays([pa.array(a_out, pa.binary()), pa.array(b_out, pa.binary())], ["a", "b"])

    # A merge join at every size: nothing bounds the groups, so they are never broadcast.
    sets = groups.hint("merge").join(signed.select("node", "shingles"), "node").groupBy("root", "node").agg(F.first("shingles").alias("shingles"))
    tasks = block_pairs(sets, "root", "node", block)
    return tasks.select("task", "node", "shingles").repartition("task").sortWithinPartitions("task").mapInArrow(compare, "a binary, b binary")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of these sets share."""
    shared = np.zeros((len(sets), len(sets)), np.float32)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.cumsum(times > 1) - 1  # only elements of two sets or more count
    use = times[column] > 1
    owner, column = owner[use], common[column[use]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    step = max(256, 8_000_000 // len(sets))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, (low, low + step))
        part = np.zeros((len(sets), min(step, int(column[-1]) + 1 - low)), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        shared += part @ part.T
    return shared


def rooted_texts(docs: DataFrame, threshold: float, width: int, block: int) -> DataFrame:
    """Per row: its doc_id, a hash of its text, and ``root``, which all texts of a class share."""
    signed = materialize(sign(docs, width), "signed")
    groups = connect(likely_links(signed, threshold - MARGIN, block))
    groups = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct())
    roots = connect(verified_links(signed, groups, threshold, block))
    return signed.select("doc_id", "text_hash", "node").join(roots, "node", "left").select("doc_id", "text_hash", F.coalesce("root", "node").alias("root"))


def duplicate_classes(docs: DataFrame, threshold: float = 0.8, width: int = 5, block: int = 1000) -> DataFrame:
    """The class of every document: those linked by chains of similarities of at least ``threshold``.

    Takes ``doc_id`` and ``text``; other columns are ignored. Shingles are
    ``width`` consecutive words between white space, lower-cased from A to Z; a
    shorter text is one shingle. Null texts and texts without words form one
    class. ``class_id`` is the smallest doc_id of the class, and each input row
    gives one row. Groups of more than ``block`` different texts are compared
    block by block in separate tasks, so no pair is left out.
    """
    rooted = rooted_texts(docs, threshold, width, block)
    return rooted.join(rooted.groupBy("root").agg(F.min("doc_id").alias("class_id")), "root").select("doc_id", "class_id")


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8, width: int = 5, block: int = 1000) -> DataFrame:
    """One document of each class, the one with the smallest doc_id, with all its columns.

    Texts of different classes all stay, also under one doc_id. Rows without a doc_id stay, since nothing tells them apart.
    """
    mark = "_".join(("text_hash", *docs.columns))  # longer than any column's name, so none has it
    named = docs.filter("doc_id IS NOT NULL")
    kept = rooted_texts(named, threshold, width, block).groupBy("root").agg(F.min(F.struct("doc_id", F.col("text_hash").alias(mark))).alias("kept")).select("kept.*")
    one = named.withColumn(mark, F.xxhash64("text")).join(kept, ["doc_id", mark], "left_semi").dropDuplicates(["doc_id", mark])
    return one.select(*docs.columns).unionByName(docs.filter("doc_id IS NULL"))
