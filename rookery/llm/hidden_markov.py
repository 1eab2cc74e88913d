"""Likelihood of whole texts under a hidden Markov language model with a corpus-wide vocabulary.

A latent state emits the form of a word (its last letters and length), and the
form emits the word by the corpus counts:

    P(words) = sum over state paths of P(forms, states)  x  product of P(word | form)

Word counts come from all training documents and grow with the corpus. They
never meet in one place: blocks of documents send their distinct words to
buckets, and the totals come back to the blocks. Baum-Welch counts are summed
over all partitions. Scoring runs the scaled forward recursion over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .groups import whole_groups
from .texts import LOWER, mix, slices, text_bytes, words

FORMS = 2048  # the last one is the end of a text
END = np.uint64(1)
STATES = 8
SEGMENT = 1024
BLOCK_BYTES = 4 << 20
BLOCKS = "block long, doc_ids array<long>, held_out array<boolean>, first array<int>, tokens binary, hashes binary, forms binary, trained binary"


def encode(docs: DataFrame) -> DataFrame:
    """Blocks of documents: tokens as places in the block's sorted distinct words, with their forms and training counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches, limit=BLOCK_BYTES):
            data, starts = text_bytes(batch.column("text"))
            hashes, begin, end, first = words(data, starts)
            lowered = LOWER[data]
            last = lowered[end - 1].astype(np.uint64) if len(end) else hashes
            before = lowered[np.maximum(end - 2, begin)].astype(np.uint64) if len(end) else hashes
            forms = mix(last + (before << np.uint64(8)) + (np.minimum(end - begin, 5).astype(np.uint64) << np.uint64(16))) % np.uint64(FORMS - 1)
            hashes, forms = np.insert(hashes, first[1:], END), np.insert(forms, first[1:], FORMS - 1)
            first = first + np.arange(len(first))
            held = batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
            distinct, at, tokens = np.unique(hashes, return_index=True, return_inverse=True)
            trained = np.bincount(tokens[np.repeat(~held, np.diff(first))], minlength=len(distinct))
            row = {"block": block, "doc_ids": batch.column("doc_id").to_pylist(), "held_out": held.tolist(), "first": first.tolist(), "tokens": tokens.astype(np.uint32).tobytes(),
                   "hashes": distinct.tobytes(), "forms": forms[at].astype(np.uint16).tobytes(), "trained": trained.astype(np.uint32).tobytes()}
            yield pa.RecordBatch.from_pylist([row], schema=schema)
            block += 1

    schema = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("first", pa.list_(pa.int32())),
                        *((name, pa.binary()) for name in ("tokens", "hashes", "forms", "trained"))])
    return docs.mapInArrow(run, BLOCKS)


def count_words(blocks: DataFrame, buckets: int) -> DataFrame:
    """Corpus counts of each block's words, by bucket of their hash; per bucket also tokens and distinct words of each form."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes, forms, trained = np.frombuffer(row["hashes"], np.uint64), np.frombuffer(row["forms"], np.uint16), np.frombuffer(row["trained"], np.uint32)
                cuts = np.searchsorted(hashes, np.array([k * (1 << 64) // buckets for k in range(1, buckets)], np.uint64))
                edges = np.concatenate(([0], cuts, [len(hashes)])).astype(np.int64)
                filled = np.flatnonzero(np.diff(edges))  # never more rows than words, however many buckets there are
                parts = [[values[edges[k] : edges[k + 1]].tobytes() for k in filled] for values in (hashes, forms, trained)]
                yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(np.full(len(filled), row["block"]))] + [pa.array(x, pa.binary()) for x in parts], ["bucket", "block", "hashes", "forms", "trained"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            for bucket in np.unique(table.column("bucket").to_numpy()):
                own = table.filter(pa.compute.equal(table.column("bucket"), int(bucket)))
                hashes, forms, trained = (np.frombuffer(b"".join(own.column(name).to_pylist()), kind) for name, kind in (("hashes", np.uint64), ("forms", np.uint16), ("trained", np.uint32)))
                sizes = [len(x) // 8 for x in own.column("hashes").to_pylist()]
                distinct, at, which = np.unique(hashes, return_index=True, return_inverse=True)
                total = np.bincount(which, trained, len(distinct)).astype(np.uint64)
                counts = [x.tobytes() for x in np.split(total[which], np.cumsum(sizes)[:-1])]
                tokens, kinds = np.bincount(forms[at], total, FORMS), np.bincount(forms[at], total > 0, FORMS)
                rows = len(own)
                sums = [np.stack((tokens, kinds)).astype(np.int64).ravel().tolist()] + [None] * (rows - 1)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(rows, bucket)), own.column("block").combine_chunks(), pa.array(counts, pa.binary()), pa.array(sums, pa.list_(pa.int64()))], ["bucket", "block", "counts", "form_sums"])

    parts = blocks.select("block", "hashes", "forms", "trained").mapInArrow(split, "bucket long, block long, hashes binary, forms binary, trained binary")
    return parts.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(add, "bucket long, block long, counts binary, form_sums array<long>")


class Model:
    """Start, transition and form probabilities of the latent states."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit

    def expected(self, forms: np.ndarray, first: np.ndarray, segment: int = SEGMENT) -> np.ndarray:
        """Baum-Welch counts over whole texts: starts, moves and emissions, one after the other.

        Longer texts are cut into segments that advance side by side. Each takes
        up the messages of its neighbours, so the counts are those of the uncut texts.
        """
        length = np.diff(first)
        pieces = -(-length // segment)
        text = np.repeat(np.arange(len(length)), pieces)
        number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = first[text] + number * segment
        size = np.minimum(segment, first[text + 1] - begin)
        # What all states share in a form's probability cancels out; without it single precision is enough.
        emit, move = (self.emit / self.emit.max(axis=0)).astype(np.float32), self.move.astype(np.float32)
        enter, leave = self.messages(emit, move, forms, begin, size, number)
        order = np.argsort(-size, kind="stable")
        begin, enter, leave = begin[order], enter[:, order], leave[:, order]
        live = len(size) - np.cumsum(np.bincount(size))  # segments longer than t
        at = np.concatenate(([0], np.cumsum(live)))
        place = np.concatenate([forms[begin[:n] + t] for t, n in enumerate(live)])
        seen = emit.take(place, axis=1)  # a row for each state, here and below
        forward, scale, onward = np.empty_like(seen), np.empty(len(place), np.float32), move.T
        for t in range(len(live) - 1):
            now = slice(at[t], at[t + 1])
            weights = seen[:, now] * (enter if t == 0 else onward @ forward[:, at[t - 1] : at[t - 1] + live[t]])
            scale[now] = weights.sum(axis=0)
            np.divide(weights, scale[now], out=forward[:, now])
        closing = forward[:, at[size[order] - 1] + np.arange(len(size))]
        leave /= (closing * leave).sum(axis=0)
        seen /= scale
        moves, back = np.zeros_like(self.move), leave[:, :0]
        for t in range(len(live) - 2, -1, -1):
            ahead = seen[:, at[t + 1] : at[t + 2]] * back
            moves += forward[:, at[t] : at[t] + live[t + 1]] @ ahead.T
            back = np.concatenate((move @ ahead, leave[:, live[t + 1] : live[t]]), axis=1)
            forward[:, at[t] : at[t + 1]] *= back  # from here on the share of each state
        rank = np.argsort(order)
        later = np.flatnonzero(number)
        before, after = closing[:, rank[later - 1]], (seen[:, : len(size)] * back)[:, rank[later]]
        moves += before @ (after / ((onward @ before) * after).sum(axis=0)).T
        starts = forward[:, : len(size)][:, number[order] == 0].sum(axis=1)
        emissions = [np.bincount(place, share, FORMS) for share in forward]
        return np.concatenate((starts, (self.move * moves).ravel(), *emissions))

    def messages(self, emit: np.ndarray, move: np.ndarray, forms: np.ndarray, begin: np.ndarray, size: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """State weights that each segment gets from the text before it (at its first token) and after it (at its last)."""
        states = len(self.start)
        enter, leave = np.repeat(self.start[:, None].astype(np.float32), len(size), axis=1), np.ones((states, len(size)), np.float32)
        goes_on = np.append(number[1:] > 0, False)
        # Through a first segment go the weights that texts start with, through one in the middle those of each state it may begin in.
        opening, middle = np.flatnonzero(goes_on & (number == 0)), np.flatnonzero(goes_on & (number > 0))
        if not len(opening):
            return enter, leave
        onward, at = move.T, begin[np.concatenate((opening, np.repeat(middle, states)))]
        ahead = np.concatenate((enter[:, opening], np.tile(np.eye(states, dtype=np.float32), len(middle))), axis=1) * emit.take(forms[at], axis=1)
        for t in range(1, size[opening[0]]):
            ahead = (onward @ ahead) * emit.take(forms[at + t], axis=1)
            if t % 8 == 0:
                total = ahead.sum(axis=0)
                total[len(opening) :] = np.repeat(total[len(opening) :].reshape(-1, states).sum(axis=1), states)
                ahead /= total
        through = dict(zip(middle.tolist(), np.split(ahead[:, len(opening) :], max(1, len(middle)), axis=1)))
        # Back through the last segments, from the end of the text.
        final = np.flatnonzero(~goes_on & (number > 0))
        final = final[np.argsort(-size[final], kind="stable")]
        end, live = begin[final] + size[final] - 1, len(final) - np.cumsum(np.bincount(size[final]))
        back = emit.take(forms[end], axis=1)
        for t in range(1, len(live) - 1):
            weights = (move @ back[:, : live[t]]) * emit.take(forms[end[: live[t]] - t], axis=1)
            back[:, : live[t]] = weights / weights.sum(axis=0) if t % 8 == 0 else weights

        passed, returned = dict(zip(opening.tolist(), ahead.T)), dict(zip(final.tolist(), back.T))
        for s in np.flatnonzero(number).tolist():
            weights = onward @ (passed[s - 1] if s - 1 in passed else through[s - 1] @ enter[:, s - 1])
            enter[:, s] = weights / weights.sum()
        for s in np.flatnonzero(goes_on).tolist()[::-1]:
            weights = move @ (returned[s + 1] if s + 1 in returned else leave[:, s + 1] @ through[s + 1])
            leave[:, s] = weights / weights.sum()
        return enter, leave

    @staticmethod
    def from_counts(counts: np.ndarray) -> "Model":
        k = STATES
        start, move, emit = counts[:k] + 0.1, counts[k : k + k * k].reshape(k, k) + 0.1, counts[k + k * k :].reshape(k, FORMS) + 0.01
        return Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True))

    def log10(self, forms: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The exact log10 probability of each text's forms, by the scaled forward recursion."""
        length = np.diff(first)
        order = np.argsort(-length, kind="stable")
        begin, size = first[:-1][order], length[order]
        live = len(size) - np.cumsum(np.bincount(size, minlength=size.max(initial=0) + 1))  # texts longer than t
        emit, total, now = np.ascontiguousarray(self.emit.T), np.zeros(len(size)), None
        for t in range(int(size.max(initial=0))):
            n = live[t]
            now = emit[forms[begin[:n] + t]] * (self.start if now is None else now[:n] @ self.move)
            scale = now.sum(axis=1)
            total[:n] += np.log10(scale)
            now /= scale[:, None]
        out = np.zeros(len(size))
        out[order] = total
        return out


def training_forms(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The forms of a block's training texts, one after another, and where each begins."""
    forms, first = np.frombuffer(row["forms"], np.uint16)[np.frombuffer(row["tokens"], np.uint32)], np.array(row["first"])
    learn = ~np.array(row["held_out"], bool)
    return forms[np.repeat(learn, np.diff(first))], np.concatenate(([0], np.cumsum(np.diff(first)[learn])))


def train(blocks: DataFrame, form_tokens: np.ndarray, rounds: int) -> Model:
    """Baum-Welch; every round counts over all training texts."""
    random = np.random.default_rng(5)
    share = (form_tokens + 1) / (form_tokens + 1).sum()
    emit = share * np.exp(random.normal(0, 1, (STATES, FORMS)))
    model = Model(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.3 / STATES) + 0.7 * np.eye(STATES), emit / emit.sum(axis=1, keepdims=True))
    for _ in range(rounds):
        shared = blocks.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            counts = 0
            for batch in batches:
                for row in batch.to_pylist():
                    forms, first = training_forms(row)
                    if len(forms):
                        counts = counts + shared.value.expected(forms, first)
            if isinstance(counts, np.ndarray):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["place", "amount"])

        parts = blocks.select("forms", "tokens", "first", "held_out").mapInArrow(expect, "place long, amount double")
        found = parts.groupBy("place").agg(F.sum("amount").alias("amount")).collect()
        if found:
            model = Model.from_counts(np.array([row.amount for row in sorted(found)]))
    return model


def score_texts(docs: DataFrame, held_out: Column, rounds: int = 14, bucket_words: int = 2_000_000) -> DataFrame:
    """The log10 probability of every whole text, under the model and under plain word frequencies.

    Takes ``doc_id`` and ``text``; other columns are ignored. Words stand
    between white space, A-Z lower-cased, and each text closes with an end
    token; a null or empty text is that token alone. Counts and states are
    learned from all rows that are not ``held_out``. Words that training never
    saw share one place, in the whole vocabulary and within each form.
    """
    blocks = materialize(encode(docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))), "blocks")
    entries = blocks.agg(F.sum(F.length("hashes"))).first()[0] or 0
    counts = materialize(count_words(blocks, max(1, entries // 8 // bucket_words)), "counts")
    sums = counts.filter("form_sums IS NOT NULL").select(F.posexplode("form_sums")).groupBy("pos").agg(F.sum("col").alias("n")).collect()
    by_form = np.zeros(2 * FORMS)
    for row in sums:
        by_form[row.pos] = row.n
    tokens, kinds = by_form.reshape(2, FORMS)
    model = docs.sparkSession.sparkContext.broadcast(train(blocks, tokens, rounds))
    whole = np.log10(tokens.sum() + 0.5 * (kinds.sum() + 1))
    of_form = np.log10(tokens + 0.5 * (kinds + 1))
    total = int(tokens.sum())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                count = np.frombuffer(b"".join(x["counts"] for x in sorted(row["parts"], key=lambda x: x["bucket"])), np.uint64)
                at, first = np.frombuffer(row["tokens"], np.uint32), np.array(row["first"])
                forms = np.frombuffer(row["forms"], np.uint16)
                word = np.log10(count + 0.5)
                per_text = lambda values: np.add.reduceat(values[at], first[:-1])
                n = np.diff(first)
                scores = model.value.log10(forms[at], first) + per_text(word - of_form[forms])
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["held_out"], pa.bool_()), pa.array(n, pa.int64()), pa.array(per_text((count > 0).astype(np.int64)), pa.int64()),
                           pa.array(np.full(len(n), total)), pa.array(per_text(word) - n * whole), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    parts = counts.groupBy("block").agg(F.collect_list(F.struct("bucket", "counts")).alias("parts"))
    joined = blocks.select("block", "doc_ids", "held_out", "first", "tokens", "forms").join(parts, "block")
    return joined.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
