"""Find and remove passages of benchmark items in training documents.

The word sequences of the items form one generalised suffix automaton. A
document's words stream through it; after each word the state tells the
longest item passage that ends there. Where that passage is as long as a
window, the window's words are hits and the state names the items that hold it.

Items are taken in shards of at most ``shard_words`` words, which bounds each
automaton and what the driver holds at once. One Python step looks a text up in
all shards: a step for each would keep a Python worker for each, and those stay
for later jobs.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import slices, text_bytes, words

# Digits, letters and everything outside ASCII make up words.
WORD = np.zeros(256, dtype=bool)
WORD[48:58] = WORD[65:91] = WORD[97:123] = WORD[128:] = True


class Passages:
    """Generalised suffix automaton of items' words, which recognises every window of an item.

    A window is ``width`` consecutive words; a shorter item is one window itself.
    """

    def __init__(self, items: list[tuple[str, str | None]], width: int = 10):
        self.width, self.names = width, [name for name, _ in items]
        data, starts = text_bytes(pa.array([text for _, text in items], pa.string()))
        hashes, _, _, first = words(data, starts, WORD)
        self.vocabulary, ids = np.unique(hashes, return_inverse=True)
        self.edges: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [ids[a:b].tolist() for a, b in zip(first, first[1:])]
        for text in texts:
            last = 0
            for word in text:
                last = self._extend(last, word)
        self.least = min([width, *(len(text) for text in texts if text)])
        # Items that hold a state's passages, for the states whose passages reach the width; whole short items.
        holders: dict[int, set[int]] = defaultdict(set)
        self.short: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for item, text in enumerate(texts):
            state = 0
            for word in text:
                state = up = self.edges[state][word]
                while up > 0 and self.length[up] >= width and item not in holders[up]:
                    holders[up].add(item)
                    up = self.link[up]
            if 0 < len(text) < width:
                self.short[state].append((len(text), item))
        self.holders = dict(holders)
        # The nearest state, this one or up the links, that ends a short item.
        self.ends = [-1] * len(self.edges)
        for state in sorted(range(1, len(self.edges)), key=self.length.__getitem__):
            self.ends[state] = state if state in self.short else self.ends[self.link[state]]

    def _extend(self, last: int, word: int) -> int:
        edges, link, length = self.edges, self.link, self.length
        if word in edges[last]:
            there = edges[last][word]
            return there if length[there] == length[last] + 1 else self._split(last, word, there)
        state = len(edges)
        edges.append({})
        link.append(0)
        length.append(length[last] + 1)
        while last >= 0 and word not in edges[last]:
            edges[last][word] = state
            last = link[last]
        if last >= 0:
            there = edges[last][word]
            link[state] = there if length[there] == length[last] + 1 else self._split(last, word, there)
        return state

    def _split(self, last: int, word: int, there: int) -> int:
        copy = len(self.edges)
        self.edges.append(dict(self.edges[there]))
        self.link.append(self.link[there])
        self.length.append(self.length[last] + 1)
        self.link[there] = copy
        while last >= 0 and self.edges[last].get(word) == there:
            self.edges[last][word] = copy
            last = self.link[last]
        return copy

    def match(self, ids: list[int]) -> Iterator[tuple[int, int, set[int]]]:
        """Each window that ends in these words: its last word, its number of words and the items that hold it."""
        edges, link, length, width, ends = self.edges, self.link, self.length, self.width, self.ends
        state = matched = 0
        for at, word in enumerate(ids):
            while state and word not in edges[state]:
                state = link[state]
                matched = length[state]
            if word in edges[state]:
                state = edges[state][word]
                matched += 1
            if matched >= width:
                top = state
                while length[link[top]] >= width:
                    top = link[top]
                yield at, width, self.holders[top]
            end = ends[state]
            while end > 0:
                for size, item in self.short[end]:
                    if size <= matched:
                        yield at, size, {item}
                end = ends[link[end]]

    def scan(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, dict[int, set[int]]]:
        """Words of each text, which of them are hits, and the items found by text."""
        hashes, begin, end, first = words(data, starts, WORD)
        hit, found = np.zeros(len(hashes), dtype=bool), defaultdict(set)
        if len(hashes) and len(self.vocabulary):
            ids = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
            known = self.vocabulary[ids] == hashes
            # Only runs of words that items use can hold a window.
            edge = np.zeros(len(hashes) + 1, dtype=bool)
            edge[first] = True
            change = np.flatnonzero(edge | (np.diff(known, prepend=False, append=False) != 0))
            for a, b in zip(change[:-1], change[1:]):
                if b - a >= self.least and known[a]:
                    for at, size, items in self.match(ids[a:b].tolist()):
                        hit[a + at - size + 1 : a + at + 1] = True
                        found[int(np.searchsorted(first, a, side="right")) - 1] |= items
        return begin, end, first, hit, found


def item_shards(items: DataFrame, width: int, shard_words: int) -> Iterator[Passages]:
    """Automata over all items, each of at most about ``shard_words`` words (more only if one item is longer)."""
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = -(-size // (2 * shard_words)) or 1  # a word and its separator take two characters at least
    for shard in range(shards):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard).collect()
        yield Passages([(row.item_id, row.text) for row in rows if row.item_id is not None], width)


def scan_shards(shards: list[Broadcast], data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, dict[int, set[str]]]:
    """As ``Passages.scan``, for the items of all shards, with their names."""
    hit, names = False, defaultdict(set)
    for shard in shards:
        begin, end, first, own, found = shard.value.scan(data, starts)
        hit = hit | own
        for text, items in found.items():
            names[text].update(shard.value.names[item] for item in items)
    return begin, end, first, hit, names


def find_passages(docs: DataFrame, items: DataFrame, width: int = 10, shard_words: int = 100_000) -> DataFrame:
    """Per document: its words, how many lie in a window of an item, and which items those are.

    Takes ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of
    the items; other columns are ignored. Null and empty texts have no words;
    items without words or id match nothing. Repeated rows are reported each.
    """
    shards = [docs.sparkSession.sparkContext.broadcast(shard) for shard in item_shards(items, width, shard_words)]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, _, first, hit, found = scan_shards(shards, *text_bytes(batch.column("text")))
            hits = np.diff(np.concatenate(([0], np.cumsum(hit)))[first])
            names = [sorted(found.get(i, ())) for i in range(len(batch))]
            columns = [batch.column("doc_id"), pa.array(np.diff(first), pa.int64()), pa.array(hits, pa.int64()), pa.array([len(x) for x in names], pa.int64()),
                       pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in names], pa.string()), pa.array(hits > 0), pa.array(names, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "items"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(report, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, items array<string>")


def remove_passages(docs: DataFrame, items: DataFrame, width: int = 10, max_coverage: float = 0.5, shard_words: int = 100_000) -> DataFrame:
    """Cut item passages out of the documents; drop a document when more than ``max_coverage`` of its words are hits.

    Rows and columns stay otherwise as they are; ``n_chars`` follows the text.
    Null and empty texts stay. All items are looked up in the whole text before
    anything is cut, so the result does not depend on the shards.
    """
    shards = [docs.sparkSession.sparkContext.broadcast(shard) for shard in item_shards(items, width, shard_words)]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, starts = text_bytes(batch.column("text"))
            begin, end, first, hit, _ = scan_shards(shards, data, starts)
            texts, keep = batch.column("text").to_pylist(), np.full(len(batch), True)
            for i in range(len(batch)):
                own = np.flatnonzero(hit[first[i] : first[i + 1]]) + first[i]
                if not len(own):
                    continue
                keep[i] = len(own) <= max_coverage * (first[i + 1] - first[i])
                pieces, at = [], starts[i]
                for run in np.split(own, np.flatnonzero(np.diff(own) > 1) + 1):
                    pieces.append(data[at : begin[run[0]]])
                    at = end[run[-1]]
                texts[i] = np.concatenate([*pieces, data[at : starts[i + 1]]]).tobytes().decode()
            changed = {"text": pa.array(texts, batch.schema.field("text").type)}
            if "n_chars" in batch.schema.names:
                sizes = np.array([-1 if text is None else len(text) for text in texts])
                changed["n_chars"] = pa.array(sizes, mask=sizes < 0).cast(batch.schema.field("n_chars").type)
            names = batch.schema.names
            yield pa.RecordBatch.from_arrays([changed.get(name, batch.column(name)) for name in names], names).filter(pa.array(keep))

    return docs.mapInArrow(clean, docs.schema)
