"""Language of whole texts with a byte convolutional network trained in numpy.

Filters of several widths slide over the bytes of fixed-length windows; each
filter keeps its largest response, and a softmax over those gives the window's
languages. A text's answer is the mean over all its windows, weighted by their
bytes. A filter of width w is stored as w tables of one row per byte value, so
a convolution is a sum of w table lookups.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .texts import LOWER, slices, text_bytes

WINDOW = 128
WIDTHS = (2, 3, 4)
UNKNOWN = "und"
LETTER = re.compile("[A-Za-z]")


def cut_windows(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts, A-Z lower-cased and filled with zeros; each one's text and number of bytes."""
    counts = -(-np.diff(starts) // WINDOW)
    text = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = starts[text] + number * WINDOW
    sizes = np.minimum(WINDOW, starts[text + 1] - begin)
    places = begin[:, None] + np.arange(WINDOW)
    rows = LOWER[data[np.minimum(places, max(len(data) - 1, 0))]] if len(text) else np.zeros((0, WINDOW), np.uint8)
    rows[np.arange(WINDOW) >= sizes[:, None]] = 0
    return rows, text, sizes


@dataclass
class ByteNetwork:
    languages: list[str]
    filters: list[np.ndarray]  # for each width: (width, 256, filters)
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The largest response of each filter in each window and where it stands."""
        best, places = [], []
        for tables in self.filters:
            width = len(tables)
            response = np.take(tables[0], rows[:, : WINDOW - width + 1], axis=0)
            for step in range(1, width):
                response += np.take(tables[step], rows[:, step : WINDOW - width + 1 + step], axis=0)
            places.append(response.argmax(axis=1) if self.training else None)
            best.append(response.max(axis=1))
        return np.concatenate(best, axis=1), places

    training = False

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(rows), len(self.languages)), np.float32)
        for at in range(0, len(rows), 2048):
            pooled, _ = self.pooled(rows[at : at + 2048])
            out[at : at + 2048] = softmax(np.maximum(pooled + self.bias, 0) @ self.dense + self.offset)
        return out


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(rows: np.ndarray, labels: np.ndarray, languages: list[str], n_filters: int = 12, epochs: int = 12, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit by Adam. Through max pooling a filter learns only from the bytes under its largest response."""
    random = np.random.default_rng(seed)
    n, total = len(languages), n_filters * len(WIDTHS)
    net = ByteNetwork(languages, [random.normal(0, 0.1, (width, 256, n_filters)).astype(np.float32) for width in WIDTHS], np.zeros(total, np.float32),
                      random.normal(0, 0.3, (total, n)).astype(np.float32), np.zeros(n, np.float32))
    net.training = True
    weights = [*net.filters, net.bias, net.dense, net.offset]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    share = np.bincount(labels, minlength=n).astype(np.float32)
    value = (len(labels) / n / np.maximum(share, 1))[labels]  # each language counts the same
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for at in range(0, len(order), 256):
            batch = order[at : at + 256]
            pooled, places = net.pooled(rows[batch])
            hidden = np.maximum(pooled + net.bias, 0)
            error = softmax(hidden @ net.dense + net.offset)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error *= value[batch, None] / len(batch)
            back = (error @ net.dense.T) * (hidden > 0)
            gradients = []
            for k, (tables, place) in enumerate(zip(net.filters, places)):
                own, gradient = back[:, k * n_filters : (k + 1) * n_filters], np.zeros_like(tables)
                for j in range(len(tables)):
                    np.add.at(gradient[j], (rows[batch[:, None], place + j], np.arange(n_filters)[None, :]), own)
                gradients.append(gradient)
            gradients += [back.sum(0), hidden.T @ error, error.sum(0)]
            step += 1
            for w, g, m, v in zip(weights, gradients, mean, square):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    net.training = False
    return net


def training_windows(docs: DataFrame, learn: Column, per_language: int, windows: int) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Up to ``windows`` windows, spread over the whole text, of up to ``per_language`` documents of each language."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, text, _ = cut_windows(*text_bytes(batch.column("text")))
            order = np.argsort(text, kind="stable")
            count = np.bincount(text, minlength=len(batch))
            first = np.cumsum(count) - count
            chosen = [order[first[i] + np.unique(np.linspace(0, count[i] - 1, windows).astype(int))] for i in range(len(batch)) if count[i]]
            chosen = np.concatenate(chosen) if chosen else np.zeros(0, int)
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(text[chosen])), pa.array([x.tobytes() for x in rows[chosen]], pa.binary())], ["lang", "window"])

    labelled = docs.filter(learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    # The chosen documents have the smallest hashes of their language. Larger ones go first, by the language's size,
    # so that a few times the sample meets in one task and not a share of every task's rows.
    order = F.xxhash64("doc_id")
    sizes = labelled.groupBy("lang").count()  # one row for each output of the network
    near = labelled.select("doc_id", "lang").join(F.broadcast(sizes), "lang").filter((order.cast("double") + 2.0**63) / 2.0**64 * F.col("count") <= 4 * per_language)
    ranked = near.select("doc_id", F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id")).alias("place"))
    chosen = ranked.filter(F.col("place") <= per_language).select("doc_id").distinct()
    found = labelled.select("doc_id", "lang", "text").join(chosen, "doc_id", "left_semi").select("lang", "text").mapInArrow(pick, "lang string, window binary").collect()
    found.sort()
    languages = sorted({row.lang for row in found})
    rows = np.frombuffer(b"".join(row.window for row in found), np.uint8).reshape(-1, WINDOW)
    return rows, np.array([languages.index(row.lang) for row in found], dtype=np.int64), languages


def identify(docs: DataFrame, held_out: Column, per_language: int = 400, windows: int = 8) -> DataFrame:
    """Predict the language of every whole text.

    Takes ``doc_id``, ``text`` and ``lang``; other columns are ignored. The
    network learns from a bounded sample, ``per_language`` documents of each
    language that are not ``held_out``; predictions use the text alone. A null
    text or one without a letter is ``und`` with score 0, and so is every text
    when no row has a language to learn from.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    rows, labels, languages = training_windows(docs, ~F.col("held_out"), per_language, windows)
    model = docs.sparkSession.sparkContext.broadcast(train(rows, labels, languages) if languages else None)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = model.value
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            names, scores = [UNKNOWN] * len(batch), np.zeros(len(batch))
            if net:
                rows, text, sizes = cut_windows(*text_bytes(batch.column("text")))
                own = net.probabilities(rows) * sizes[:, None]
                sums = np.stack([np.bincount(text, own[:, k], len(batch)) for k in range(len(net.languages))], axis=1)
                share = sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)
                for i, x in enumerate(texts):
                    if x and (LETTER.search(x) or any(map(str.isalpha, x))):
                        names[i], scores[i] = net.languages[share[i].argmax()], min(1.0, share[i].max())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(names), pa.array(scores)], ["doc_id", "held_out", "lang_pred", "score"])

    return docs.select("doc_id", "text", "held_out").mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double")
