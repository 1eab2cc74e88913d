"""Best-fit packing of documents into sequences, with a certificate for the number of sequences.

Documents are cut into pieces of at most one sequence. Each partition packs its
pieces by best-fit decreasing and computes lower bounds from dual-feasible
functions: functions of the piece length whose sum over any sequence stays
within its capacity. Where the bound equals the number of sequences used, the
packing is proven optimal and final. Partitions with a gap keep their full
sequences, exchange the other pieces with each other and pack again, until that
saves no sequence. The number of pieces in a partition has a bound in every round.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .texts import slices
from .tokens import encoder

END_ID = 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """The largest bound that the dual-feasible functions give for these lengths."""
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    sizes = np.arange(capacity + 1, dtype=np.int64)
    best = -(-int(counts @ sizes) // capacity)
    # Lengths over capacity - k count as whole sequences and lengths under k as nothing, for each k up to half.
    number, total = np.cumsum(counts), np.cumsum(counts * sizes)
    k = np.arange(1, capacity // 2 + 1)
    whole = number[-1] - number[capacity - k]
    best = max(best, int((whole - (-(total[capacity - k] - total[k - 1]) // capacity)).max(initial=0)))
    # Lengths rounded down to multiples of capacity / (m + 1), valued in parts of 1 / m; exact multiples keep their share.
    for m in range(1, 24):
        parts, rest = np.divmod(sizes * (m + 1), capacity)
        value = np.where(rest == 0, sizes * m, parts * capacity)  # in units of 1 / (m * capacity)
        best = max(best, -(-int(counts @ value) // (m * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each piece's sequence and offset, and the space left in each sequence."""
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free: list[list[int]] = [[] for _ in range(capacity + 1)]  # open sequences by the space left
    left: list[int] = []
    spaces = 0  # bit g is set where a sequence with g ids left is open
    for i, size in zip(order.tolist(), lengths[order].tolist()):
        fitting = spaces >> size
        if fitting:
            gap = size + (fitting & -fitting).bit_length() - 1
            bin_id = free[gap].pop()
            if not free[gap]:
                spaces ^= 1 << gap
        else:
            gap, bin_id = capacity, len(left)
            left.append(capacity)
        bins[i], offsets[i] = bin_id, capacity - gap
        left[bin_id] = gap - size
        if gap > size:
            free[gap - size].append(bin_id)
            spaces |= 1 << (gap - size)
    return bins, offsets, np.array(left, dtype=np.int64)


def cut_documents(docs: DataFrame, definition: str, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` ids of every document, each document ending with the end id."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, step = encoder(definition), np.array([END_ID], "<u4").tobytes(), 4 * capacity
        for batch in slices(batches):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text").to_pylist())):
                ids += end
                rows += [(doc_id, at // step, at // 4, len(ids[at : at + step]) // 4, zlib.crc32(ids[at : at + step])) for at in range(0, len(ids), step)]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, definition: str, capacity: int = 2048, pieces_per_partition: int = 50_000) -> DataFrame:
    """Pack every document into as few sequences of ``capacity`` ids as the method finds.

    Takes ``doc_id`` and ``text``; other columns are ignored. A null or empty
    text is its end id alone. Repeated rows are packed each on their own. An
    empty table gives no rows. Returns one row per piece with its sequence
    and offset; ``certified`` tells whether its partition met the lower bound.
    """
    pieces = materialize(cut_documents(docs, definition, capacity), "pieces")
    done, round_no, waiting, used = [], 0, None, float("inf")
    while count := pieces.count():
        partitions = -(-count // pieces_per_partition)

        def pack(batches: Iterator[pa.RecordBatch], round_no: int = round_no, alone: bool = partitions == 1) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext

            if not (held := list(batches)):
                return
            table = pa.Table.from_batches(held)
            lengths = table.column("length").to_numpy().astype(np.int64)
            if not len(lengths):
                return
            bins, offsets, left = best_fit(lengths, capacity)
            proven = len(left) == lower_bound(lengths, capacity)
            settled = np.full(len(lengths), True) if proven or alone else left[bins] == 0
            first = (round_no << 56) + (TaskContext.get().partitionId() << 32)
            for name, values in (("sequence_id", bins + first), ("offset", offsets), ("certified", np.full(len(lengths), proven)), ("settled", settled)):
                table = table.append_column(name, pa.array(values))
            yield from table.to_batches(10_000)

        spread = pieces.repartition(partitions, F.xxhash64("doc_id", "piece", F.lit(round_no)))
        packed = materialize(spread.mapInArrow(pack, f"{PIECES}, sequence_id long, offset long, certified boolean, settled boolean"), "packed")
        now = packed.filter("offset = 0").count()  # each sequence has one such piece
        if now >= used:
            done.append((packed if now == used else waiting).drop("settled"))
            break
        done.append(packed.filter("settled").drop("settled"))
        waiting = packed.filter("NOT settled")
        used, pieces = waiting.filter("offset = 0").count(), waiting.select(*pieces.columns)
        round_no += 1
    if not done:
        return pieces.selectExpr("*", "0L AS sequence_id", "0L AS offset", "true AS certified")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out
