"""Remove passages that a corpus repeats, byte by byte, with a Burrows-Wheeler transform of what may repeat.

A passage is a run of ``LENGTH`` bytes that also starts somewhere else. Every
window of that length has an anchor, the smallest hash of its short substrings,
and equal windows have equal anchors. Consecutive windows with one anchor form
a context. An anchor that occurs once rules its context out; a context that
occurs twice as a whole repeats as a whole. Only contexts that share an anchor
but differ go to the transform, where intervals of equal prefixes grow by
backward extension, one byte at a time, up to the passage length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .groups import block_pairs, whole_groups
from .texts import SpanHash, mix, runs, slices, text_bytes

LENGTH = 200
ANCHOR = 40
BLOCK_BYTES = 4 << 20
REPEATED, COMPARE = 1, 2  # what is known of a context
SPLITTER = 0xFF  # never part of UTF-8


def contexts(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Contexts of all texts: first window, number of windows, hash of the anchor, hash of the whole context."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    spans = SpanHash(data)
    grams = mix(spans.windows(ANCHOR))
    # Smallest hash over a sliding range; the place in the low bits lets the leftmost win.
    bits = np.uint64(max(1, len(data).bit_length()))
    low = (grams >> bits << bits) + np.arange(len(grams), dtype=np.uint64)
    reach, width = LENGTH - ANCHOR + 1, 1
    while 2 * width <= reach:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[: len(low) - (reach - width)], low[reach - width :])
    anchor = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    inside = np.zeros(len(anchor), bool)
    for a, b in zip(starts[:-1], starts[1:]):
        inside[a : max(a, b - LENGTH + 1)] = True
    new = inside.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    number = np.add.reduceat(inside, first, dtype=np.int64) if len(first) else none
    # The smallest hashes are all small; mixed once more they spread over the whole range.
    return first, number, mix(grams[anchor[first]]), spans.of(first, first + number + LENGTH - 1)


def find_contexts(texts: DataFrame) -> DataFrame:
    """Blocks of texts with all their contexts, sorted by anchor; equal contexts of a block share one entry of anchors and wholes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches, limit=BLOCK_BYTES):
            data, starts = text_bytes(batch.column("text"))
            first, number, anchor, whole = contexts(data, starts)
            order = np.lexsort((whole, anchor))
            first, number, anchor, whole = (x[order] for x in (first, number, anchor, whole))
            new = np.flatnonzero(np.diff(anchor, prepend=~anchor[:1]) | np.diff(whole, prepend=~whole[:1]))
            text = np.searchsorted(starts, first, side="right") - 1
            keys = batch.column("key").to_numpy()
            columns = [keys[text], (first - starts[text]).astype(np.uint32), number.astype(np.uint8), np.diff(new, append=len(anchor)).astype(np.uint32), anchor[new], whole[new]]
            yield pa.RecordBatch.from_arrays([pa.array([block])] + [pa.array([x.tobytes()], pa.binary()) for x in columns], ["block", "keys", "places", "numbers", "times", "anchors", "wholes"])
            block += 1

    return texts.mapInArrow(run, "block long, keys binary, places binary, numbers binary, times binary, anchors binary, wholes binary")


def judge_contexts(blocks: DataFrame, buckets: int) -> DataFrame:
    """Per block and bucket of anchors, what is known of each different context after a look at all blocks."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                anchors, wholes = np.frombuffer(row["anchors"], np.uint64), np.frombuffer(row["wholes"], np.uint64)
                again = np.frombuffer(row["times"], np.uint32) > 1
                cuts = np.searchsorted(anchors, np.array([k * (1 << 64) // buckets for k in range(1, buckets)], np.uint64))
                edges = np.concatenate(([0], cuts, [len(anchors)])).astype(np.int64)
                filled = np.flatnonzero(np.diff(edges))  # never more rows than contexts, however many buckets there are
                parts = [[values[edges[k] : edges[k + 1]].tobytes() for k in filled] for values in (anchors, wholes, again)]
                yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(np.full(len(filled), row["block"]))] + [pa.array(x, pa.binary()) for x in parts], ["bucket", "block", "anchors", "wholes", "again"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            anchors, wholes = (np.frombuffer(b"".join(table.column(name).to_pylist()), np.uint64) for name in ("anchors", "wholes"))
            again = np.frombuffer(b"".join(table.column("again").to_pylist()), bool)
            sizes = [len(x) for x in table.column("again").to_pylist()]
            _, kept, which, times = np.unique(wholes, return_index=True, return_inverse=True, return_counts=True)
            _, group, different = np.unique(anchors[kept], return_inverse=True, return_counts=True)
            known = np.where((times > 1)[which] | again, REPEATED, 0).astype(np.uint8)
            known[kept[different[group] > 1]] |= COMPARE  # one of each context is enough
            parts = [x.tobytes() for x in np.split(known, np.cumsum(sizes)[:-1])]
            yield pa.RecordBatch.from_arrays([table.column("bucket").combine_chunks(), table.column("block").combine_chunks(), pa.array(parts, pa.binary())], ["bucket", "block", "known"])

    parts = blocks.select("block", "times", "anchors", "wholes").mapInArrow(split, "bucket long, block long, anchors binary, wholes binary, again binary")
    return parts.repartition("bucket").sortWithinPartitions("bucket", "block").mapInArrow(judge, "bucket long, block long, known binary")


def per_text(blocks: DataFrame, judged: DataFrame) -> DataFrame:
    """The contexts of each text that repeat or need comparing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                known = np.frombuffer(b"".join(x["known"] for x in sorted(row["parts"], key=lambda x: x["bucket"])), np.uint8)
                keys, places, numbers, times, anchors = (np.frombuffer(row[name], kind) for name, kind in (("keys", np.int64), ("places", np.uint32), ("numbers", np.uint8), ("times", np.uint32), ("anchors", np.uint64)))
                compared, known = known & COMPARE, np.repeat(known & REPEATED, times)
                known[np.cumsum(times) - times] |= compared
                columns = [keys, places, numbers, np.repeat(anchors, times), known]
                use = np.flatnonzero(known)
                use = use[np.argsort(columns[0][use], kind="stable")]
                keys, *rest = (x[use] for x in columns)
                distinct, first = np.unique(keys, return_index=True)
                compare = np.add.reduceat(rest[3] & COMPARE, first, dtype=np.int64) if len(first) else first
                yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(compare)] + [pa.array([x.tobytes() for x in np.split(values, first[1:])][: len(first)], pa.binary()) for values in rest],
                                                 ["key", "compare", "places", "numbers", "anchors", "known"])

    parts = judged.groupBy("block").agg(F.collect_list(F.struct("bucket", "known")).alias("parts"))
    found = blocks.drop("wholes").join(parts, "block").mapInArrow(run, "key long, compare long, places binary, numbers binary, anchors binary, known binary")
    # Copies of a text have the same contexts; the first copy holds those to compare.
    return found.groupBy("key").agg(F.max_by(F.struct("compare", "places", "numbers", "anchors", "known"), "compare").alias("found"))


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Which places of a (cyclic) byte string start a substring of ``length`` bytes that starts elsewhere too.

    Sorts the rotations, takes the transform and expands intervals breadth
    first: all strings of one length before any longer one. A boundary between
    intervals found at level l has a common prefix of l bytes; boundaries not
    found before ``length`` lie between equal substrings.
    """
    n = len(text)
    packed = np.zeros(n, np.uint64)
    for step in range(8):
        packed = (packed << np.uint64(8)) | np.roll(text, -step)
    rank, depth = np.unique(packed, return_inverse=True)[1], 8
    while depth < length and rank.max() < n - 1:
        rank = np.unique(rank * n + np.roll(rank, -depth), return_inverse=True)[1]
        depth *= 2
    order = np.argsort(rank, kind="stable")
    transform = text[order - 1]
    back = np.empty(n, np.int64)  # where a rotation goes when its transform byte is put in front
    by_byte = np.argsort(transform, kind="stable")
    back[by_byte] = np.arange(n)
    column = transform[by_byte]
    edge = np.ones(n + 1, bool)
    edge[1:n] = column[1:] != column[:-1]
    found = np.zeros(n + 1, bool)
    found[0] = found[n] = True
    owner = np.full(n + 2, -1, np.int64)  # shifted by one, so that both neighbours exist
    left, right, used = np.array([0]), np.array([n]), 0
    for _ in range(length):
        if not len(left):
            break
        size = right - left
        own = np.repeat(np.arange(len(left)), size)
        target = back[np.arange(len(own)) + np.repeat(left - np.cumsum(size) + size, size)]
        owner[target + 1] = own + used
        begins = edge[target] | (owner[target] != own + used)
        ends = edge[target + 1] | (owner[target + 2] != own + used)
        left, right = np.sort(target[begins]), np.sort(target[ends]) + 1
        new = ~found[right]
        left, right = left[new], right[new]
        found[right] = True
        used += len(size)
    out = np.zeros(n, bool)
    out[order] = ~found[:-1] | ~found[1:]
    return out


def compare_contexts(pieces: DataFrame, block: int) -> DataFrame:
    """For each context with a repeated window: one bit per window, set where it repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            task = table.column("task").to_numpy()
            first = np.flatnonzero(np.concatenate(([True], task[1:] != task[:-1])))
            begin = 0
            for cut in [*first[1:], len(task)]:  # some tasks at once, each of them whole
                if cut - begin < 4000 and cut < len(task):
                    continue
                own = {(row["key"], row["place"]): row["bytes"] for row in table.slice(begin, cut - begin).to_pylist()}
                begin = cut
                text = np.frombuffer(b"".join(x + bytes([SPLITTER]) for x in own.values()), np.uint8)
                repeated, at, rows = repeated_starts(text, LENGTH), 0, []
                for (key, place), x in own.items():
                    windows = repeated[at : at + len(x) - LENGTH + 1]
                    at += len(x) + 1
                    if windows.any():
                        rows.append((key, place, np.packbits(windows).tobytes()))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))], ["key", "place", "windows"])

    tasks = block_pairs(pieces.withColumn("piece", F.xxhash64("key", "place")), "anchor", "piece", block)
    return tasks.select("task", "key", "place", "bytes").repartition("task").sortWithinPartitions("task").mapInArrow(run, "key long, place long, windows binary")


def remove_repeated(docs: DataFrame, block: int = 2000, bucket_contexts: int = 2_000_000) -> DataFrame:
    """Per document, what remains without repeated passages of 200 bytes.

    Takes ``doc_id`` and ``text``; other columns are ignored. A null text is
    empty. Passages never cross documents and count wherever else they start,
    in the same document too; copies of a text of 200 bytes or more therefore
    lose all of it. Returns the number of bytes, of removed bytes and of removed
    runs, the digest of the remaining bytes, and ``kept``, those bytes.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    blocks = materialize(find_contexts(docs.select("key", "text")), "contexts")
    number = (blocks.agg(F.sum(F.length("anchors"))).first()[0] or 0) // 8
    found = per_text(blocks, judge_contexts(blocks, max(1, number // bucket_contexts)))

    def digest(doc_id: int | None, data: np.ndarray, removed: np.ndarray) -> dict:
        kept = data[~removed].tobytes()
        begin, _ = runs(removed, np.array([0, len(data)]))
        return {"doc_id": doc_id, "n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": len(begin), "kept_sha256": hashlib.sha256(kept).hexdigest(), "kept": kept}

    def covered(size: int, starts: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Bytes in runs of ``windows`` consecutive windows from these starts."""
        change = np.zeros(size + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + windows + LENGTH - 1, -1)
        return np.cumsum(change[:-1]) > 0

    results = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    done_type = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary())])
    open_type = pa.schema([*done_type, ("key", pa.int64()), ("text", pa.binary()), ("removed", pa.binary()), ("places", pa.binary()), ("numbers", pa.binary()), ("anchors", pa.binary())])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for row in batch.to_pylist():
                data, known = np.frombuffer(row["text"].encode(), np.uint8), row["found"]
                if not known:
                    rows.append(digest(row["doc_id"], data, np.zeros(len(data), bool)))
                    continue
                places, numbers, anchors, flags = (np.frombuffer(known[name], kind) for name, kind in (("places", np.uint32), ("numbers", np.uint8), ("anchors", np.uint64), ("known", np.uint8)))
                whole, compare = flags & REPEATED > 0, flags & COMPARE > 0
                removed = covered(len(data), places[whole].astype(np.int64), numbers[whole].astype(np.int64))
                if known["compare"] and (compare & ~whole).any() or compare.any():
                    rows.append({"doc_id": row["doc_id"], "key": row["key"], "text": data.tobytes(), "removed": np.packbits(removed).tobytes(), "places": places[compare].tobytes(), "numbers": numbers[compare].tobytes(), "anchors": anchors[compare].tobytes()})
                else:
                    rows.append(digest(row["doc_id"], data, removed))
            yield pa.RecordBatch.from_pylist(rows, schema=open_type)

    joined = docs.join(found, "key", "left").select("doc_id", "key", "text", "found")
    settled = materialize(joined.mapInArrow(settle, f"doc_id long, {results}, key long, text binary, removed binary, places binary, numbers binary, anchors binary"), "settled")
    waiting = settled.filter("key IS NOT NULL")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                places, numbers, anchors = (np.frombuffer(row[name], kind) for name, kind in (("places", np.uint32), ("numbers", np.uint8), ("anchors", np.int64)))
                pieces = [row["text"][a : a + b + LENGTH - 1] for a, b in zip(places.tolist(), numbers.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(np.full(len(places), row["key"])), pa.array(places.astype(np.int64)), pa.array(pieces, pa.binary())], ["anchor", "key", "place", "bytes"])

    pieces = waiting.select("key", "text", "places", "numbers", "anchors").mapInArrow(cut, "anchor long, key long, place long, bytes binary").dropDuplicates(["key", "place"])
    windows = compare_contexts(materialize(pieces, "pieces"), block).groupBy("key").agg(F.collect_list(F.struct("place", "windows")).alias("repeated"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                data = np.frombuffer(row["text"], np.uint8)
                removed = np.unpackbits(np.frombuffer(row["removed"], np.uint8), count=len(data)).astype(bool)
                starts = [x["place"] + np.flatnonzero(np.unpackbits(np.frombuffer(x["windows"], np.uint8))) for x in row["repeated"] or []]
                if starts:
                    starts = np.concatenate(starts)
                    removed |= covered(len(data), starts, np.ones(len(starts), np.int64))
                rows.append(digest(row["doc_id"], data, removed))
            yield pa.RecordBatch.from_pylist(rows, schema=done_type)

    finished = waiting.select("doc_id", "key", "text", "removed").join(windows, "key", "left").mapInArrow(finish, f"doc_id long, {results}")
    return settled.filter("key IS NULL").select(*finished.columns).unionByName(finished)
