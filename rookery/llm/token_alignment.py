"""Alignment of two tokenizers' tokens over the same bytes, and how well each link is attested in the corpus.

All tokens of both kinds are sorted by their start. A group ends where the next
token starts at the furthest end so far, which is where tokens of both kinds
end. Inside a group, each start opens a new overlap between the latest tokens
of either kind.

How many documents hold a link is counted over the whole corpus. Blocks of
documents send their distinct links out once and get the counts back, so what
moves is far less than one row per token.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .texts import slices
from .tokens import PieceEncoder, encoder, piece_encoder

LONGS = ("doc_ids", "n_a", "n_b", "n_groups", "n_links", "held", "links", "documents")
PART_BYTES = 1 << 17  # text whose tokens are aligned at once; aligning takes over a hundred times as much memory
FIGURES = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def byte_values() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: printable ones for themselves, the others from U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in own]
    return {chr(byte): byte for byte in own} | {chr(256 + i): byte for i, byte in enumerate(others)}


@lru_cache(maxsize=1)
def vocabularies(definition: str, model: bytes) -> tuple[list[bytes], list[bytes]]:
    """The bytes of every token of a byte-level tokenizer and of a sentencepiece model."""
    tokenizer, pieces = encoder(definition, plain=True).tokenizer, piece_encoder(model).processor
    value = byte_values()
    entries = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    ours = [bytes(value[x] for x in entry) if all(x in value for x in entry) else entry.encode() for entry in entries]
    theirs = [bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace(PieceEncoder.BLANK, " ").encode() for i in range(pieces.vocab_size())]
    return ours, theirs


def coalesce(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Align two rows of tokens that cover the same bytes, given the bytes of each token.

    Returns the order of all tokens (A's, then B's) by start, the group of each
    in that order, and the places of the A and B tokens of each overlap.
    """
    ends = np.concatenate((np.cumsum(a_sizes), np.cumsum(b_sizes)))
    starts = ends - np.concatenate((a_sizes, b_sizes))
    of_b = np.arange(len(ends)) >= len(a_sizes)
    order = np.lexsort((of_b, starts))
    starts, of_b = starts[order], of_b[order]
    reached = np.maximum.accumulate(ends[order])
    group = np.cumsum(np.concatenate(([True], starts[1:] >= reached[:-1]))[: len(order)]) - 1
    last = np.concatenate((starts[1:] != starts[:-1], [True]))[: len(order)]  # of all tokens that start here
    latest = [np.maximum.accumulate(np.where(side, order, -1))[last] for side in (~of_b, of_b)] if len(order) else [order, order]
    return order, group, latest[0], latest[1] - len(a_sizes)


def written(ids: np.ndarray, marks: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Each id in decimal behind its mark (0: none), all in one string, and where each ends."""
    digits = len(str(ids.max(initial=0)))
    scale = 10 ** np.arange(digits - 1, -1, -1)
    text = np.concatenate((marks[:, None], ids[:, None] // scale % 10 + 48), axis=1).astype(np.uint8)
    use = np.concatenate((marks[:, None] > 0, (ids[:, None] >= scale) | (scale == 1)), axis=1)
    return text[use].tobytes(), np.cumsum(use.sum(axis=1))


def align(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Blocks of documents: figures of each document, the block's distinct links, and how often each document holds which of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode_a, encode_b, (bytes_a, bytes_b) = encoder(definition, plain=True), piece_encoder(model), vocabularies(definition, model)
        size_a, size_b = (np.array([len(x) for x in tokens]) for tokens in (bytes_a, bytes_b))
        block = TaskContext.get().partitionId() << 32

        def figures(texts: list[str | None]) -> tuple[np.ndarray, ...]:
            """Per document: tokens of either kind, groups, links, distinct links and a digest; then those distinct links and how often it holds each."""
            all_a, all_b = [], []
            for text, ids_a, ids_b in zip(texts, encode_a(" " + (text or "") for text in texts), encode_b(texts)):
                ids_a, whole = np.frombuffer(ids_a, np.uint32).astype(np.int64), (" " + (text or "")).encode()
                same = text and all(b"".join(map(tokens.__getitem__, ids)) == whole for tokens, ids in ((bytes_a, ids_a.tolist()), (bytes_b, ids_b)))
                all_a.append(ids_a if same else ids_a[:0])
                all_b.append(np.array(ids_b if same else [], np.int64))
            n_a, n_b = np.array([len(x) for x in all_a]), np.array([len(x) for x in all_b])
            a, b = np.concatenate(all_a), np.concatenate(all_b)
            order, group, link_a, link_b = coalesce(size_a[a], size_b[b])
            owner = np.concatenate((np.repeat(np.arange(len(texts)), n_a), np.repeat(np.arange(len(texts)), n_b)))

            # Each document's groups as text: A's ids, a bar and B's ids.
            of_b = order >= len(a)
            by_side = np.argsort(2 * group + of_b, kind="stable")
            ordered, own_group, own_side = order[by_side], group[by_side], of_b[by_side]
            marks = np.full(len(ordered), ord(","))
            marks[1:][own_side[1:] != own_side[:-1]] = ord("|")
            marks[1:][own_group[1:] != own_group[:-1]] = ord(";")
            first = np.searchsorted(owner[ordered], np.arange(len(texts) + 1))
            marks[first[:-1][first[:-1] < first[1:]]] = 0
            string, ends = written(np.concatenate((a, b))[ordered], marks)
            cuts = np.concatenate(([0], ends))[first]
            digests = [hashlib.sha256(string[x:y]).hexdigest() if y > x else "" for x, y in zip(cuts, cuts[1:])]
            opens = np.concatenate(([True], own_group[1:] != own_group[:-1]))[: len(ordered)]

            links, which = np.unique(a[link_a] << 32 | b[link_b], return_inverse=True)
            doc = owner[link_a]
            held, times = np.unique(doc * max(len(links), 1) + which, return_counts=True)
            held_by, place = np.divmod(held, max(len(links), 1))
            count = lambda of: np.bincount(of, minlength=len(texts))
            return n_a, n_b, count(owner[ordered][opens]), count(doc), count(held_by), np.array(digests, object), links[place], times

        for batch in slices(batches):
            parts = [figures(part.column("text").to_pylist()) for part in slices([batch], limit=PART_BYTES)]
            *counts, digests, held, times = map(np.concatenate, zip(*parts))
            links, place = np.unique(held, return_inverse=True)  # the block's distinct links
            lists = [batch.column("doc_id"), *counts, links, np.bincount(place, minlength=len(links)), pa.array(digests, pa.string())]
            columns = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)) for x in lists] + [pa.array([x.astype(np.uint32).tobytes()]) for x in (place, times)]
            yield pa.RecordBatch.from_arrays([pa.array([block]), *columns], ["block", *LONGS, "digests", "places", "times"])
            block += 1

    return docs.mapInArrow(run, f"block long, {', '.join(f'{name} array<long>' for name in LONGS)}, digests array<string>, places binary, times binary")


def align_tokens(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) and of a sentencepiece model (B) in every whole text.

    Takes ``doc_id`` and ``text``; other columns are ignored. Both see the text
    behind one blank; strings of special tokens are plain text. Returns the
    number of tokens, groups and links (overlapping pairs of an A and a B
    token), the sum over links of the number of documents that hold such a pair
    of ids, how many links are the best attested of their A id (ties included),
    and a digest of the groups. A null or empty text, and one that a
    vocabulary cannot spell, has no tokens: zeros and an empty digest. Repeated
    rows count as documents of their own.
    """
    blocks = materialize(align(docs.select(F.col("doc_id").cast("long"), "text"), definition, model), "aligned")
    sent = blocks.select("block", F.posexplode(F.arrays_zip("links", "documents")).alias("place", "link")).select("block", "place", "link.*")
    counts = sent.groupBy("links").agg(F.sum("documents").alias("count"))
    # An id has at most as many partners as the other vocabulary has tokens.
    most = F.max("count").over(Window.partitionBy(F.shiftright("links", 32)))
    counted = counts.select("links", "count", (F.col("count") == most).alias("best"))
    returned = sent.drop("documents").join(counted, "links").groupBy("block").agg(F.collect_list(F.struct("place", "best", "count")).alias("counts"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                own = {name: batch.column(name)[i] for name in batch.schema.names}
                doc = np.repeat(np.arange(len(own["doc_ids"])), own["held"].values.to_numpy())
                place, times = (np.frombuffer(own[name].as_py(), np.uint32) for name in ("places", "times"))
                sums = np.zeros((2, len(own["doc_ids"])), np.int64)
                if len(place):
                    at, *found = (own["counts"].values.field(k).to_numpy(zero_copy_only=False) for k in range(3))
                    by_place = np.argsort(at)
                    for total, values in zip(sums, found):
                        np.add.at(total, doc, values[by_place][place] * times.astype(np.int64))
                columns = [*(own[name].values for name in ("doc_ids", "n_a", "n_b", "n_groups", "n_links")), *map(pa.array, sums), own["digests"].values]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return blocks.drop("links", "documents").join(returned, "block", "left").mapInArrow(finish, FIGURES)
