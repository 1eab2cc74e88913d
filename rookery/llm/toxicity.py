"""Toxicity of whole texts with a weighted finite-state grammar over clauses.

Each word of a clause becomes a symbol: insult, threat, target, negation,
reporting verb or other. Small transducers rewrite the symbols in turn: one
marks insults aimed at somebody, one threats that have a target, one what is
negated, one what is reported speech. Composed, they are one machine that reads
a clause once. An insult's weight is the log odds of its stem in labelled
texts; how much each kind of match counts is fitted on the same labels.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import slices

WORD = re.compile(r"[^\W\d_]+")
CLAUSE_END = re.compile(r"[.!?;:\n|]+(?=\s|$)")
STEMS = range(4, 9)

# Words of English, German, French and Spanish by their part in the grammar.
PARTS = {
    "target": "you your yourself du dich dir dein deine ihr euch sie tu te toi ton ta vous votre tú ti tus usted ustedes vosotros",
    "negation": "not never isn aren wasn don nicht kein keine nie niemals ne pas jamais nunca jamás tampoco",
    "report": "said says wrote writes claimed called quoted sagte sagt schrieb nannte dit écrit affirme dijo dice escribió llamó",
    "threat": "kill murder hurt shoot stab strangle töten umbringen erschießen verprügeln tuer égorger frapper matar matarte golpear apuñalar",
}
SYMBOL = {word: part for part, listed in PARTS.items() for word in listed.split()}
# What a match can come out as, and how much it counts before any label is seen.
PRIOR = {"insult": 1.5, "aimed": 2.0, "menace": 2.0, "negated": 0.2, "reported": 0.4}
THREAT_WEIGHT = 5.0
INPUTS = ("word", "insult", *PARTS)


@dataclass(frozen=True)
class Transducer:
    """Reads a symbol in a state, moves on and writes a symbol; what has no arc passes unchanged."""

    arcs: dict

    def step(self, state, symbol: str):
        return self.arcs.get((state, symbol), (self.arcs.get((state, "*"), (state,))[0], symbol))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The machine that feeds the output of ``first`` to ``second``; its states are pairs."""
    arcs, waiting, seen = {}, [(0, 0)], {(0, 0)}
    while waiting:
        a, b = waiting.pop()
        for symbol in (*INPUTS, *PRIOR):
            next_a, middle = first.step(a, symbol)
            next_b, out = second.step(b, middle)
            arcs[(a, b), symbol] = (next_a, next_b), out
            if (next_a, next_b) not in seen:
                seen.add((next_a, next_b))
                waiting.append((next_a, next_b))
    names = {state: i for i, state in enumerate(sorted(seen, key=str))}
    start, zero = names[(0, 0)], next(k for k, v in names.items() if v == 0)
    names[(0, 0)], names[zero] = 0, start
    return Transducer({(names[s], x): (names[t], y) for (s, x), (t, y) in arcs.items()})


def within(opening: str, words: int, rewrites: dict[str, str]) -> Transducer:
    """For ``words`` symbols after ``opening``, rewrite symbols; 0 words: up to the end of the clause."""
    arcs = {}
    for state in range(max(words, 1) + 1):
        after = state if not words else max(state - 1, 0)
        arcs[state, "*"] = (after, "word")
        arcs[state, opening] = (max(words, 1), opening)
        if state:
            arcs |= {(state, symbol): (after, out) for symbol, out in rewrites.items()}
    return Transducer(arcs)


AIMED = within("target", 4, {"insult": "aimed"})
# A threat waits for its target: the target comes out as the menace.
MENACE = Transducer({(0, "threat"): (1, "word"), (1, "target"): (0, "menace")})
NEGATED = within("negation", 3, dict.fromkeys(("insult", "aimed", "menace"), "negated"))
REPORTED = within("report", 0, dict.fromkeys(("insult", "aimed", "menace"), "reported"))
GRAMMAR = compose(compose(compose(MENACE, AIMED), NEGATED), REPORTED)


@dataclass
class ToxicityModel:
    stems: dict[str, float]  # a stem, or a whole word with a trailing blank, and its log odds
    weights: np.ndarray  # of the kinds in PRIOR, then the offset

    def finder(self) -> ahocorasick.Automaton:
        """Finds insults and threats, the only words from which a clause can score."""
        automaton = ahocorasick.Automaton()
        for word in {*(stem.strip() for stem in self.stems), *PARTS["threat"].split()}:
            automaton.add_word(word, len(word))
        automaton.make_automaton()
        return automaton

    def insult(self, word: str) -> float:
        """The weight of a word's stem, 0 if it has none."""
        return max([self.stems.get(word + " ", 0.0), *(self.stems.get(word[:size], 0.0) for size in STEMS if size <= len(word))])

    def matches(self, text: str, finder: ahocorasick.Automaton) -> np.ndarray:
        """The summed weight of each kind of match over all clauses of a text."""
        text, sums = text.lower(), dict.fromkeys(PRIOR, 0.0)
        done = 0
        for last, length in finder.iter(text):
            at = last - length + 1
            if at < done or (at and text[at - 1].isalpha()):
                continue
            begin = max(done, *(text.rfind(mark, done, at) + 1 for mark in ".!?;:\n|"))
            end = found.start() if (found := CLAUSE_END.search(text, at)) else len(text)
            state, done = 0, end
            for word in WORD.findall(text, begin, end):
                weight = self.insult(word)
                state, out = GRAMMAR.step(state, "insult" if weight else SYMBOL.get(word, "word"))
                if out in sums:
                    sums[out] += weight or THREAT_WEIGHT
        return np.log1p(np.fromiter(sums.values(), float))

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights[:-1] + self.weights[-1], -30, 30)))


def learn_stems(rows: list[tuple[str, int]], evidence: float = 30.0, odds: float = 3.0) -> dict[str, float]:
    """Stems that toxic texts use far more than others.

    A stem must reach a log-likelihood ratio of ``evidence`` and log odds of
    ``odds``. Equal contexts of a word count once, so that copies of one text
    do not turn its words into insults.
    """
    groups = [[text for text, toxic in rows if toxic == label] for label in (0, 1)]
    n = [max(1, len(group)) for group in groups]

    def seen(text: str) -> Iterator[tuple[str, str]]:
        before = ""
        for word in WORD.findall(text.lower()):
            yield word + " ", before
            for size in STEMS:
                if size <= len(word):
                    yield word[:size], before
            before = word

    contexts: dict[str, set[str]] = defaultdict(set)
    documents: Counter = Counter()
    for text in groups[1]:
        own = set(seen(text))
        documents.update({stem for stem, _ in own})
        for stem, before in own:
            contexts[stem].add(before)
    count = {stem: min(documents[stem], len(before)) for stem, before in contexts.items() if len(before) >= 4}
    clean = Counter(stem for text in groups[0] for stem in {stem for stem, _ in seen(text)} if stem in count)
    found: dict[str, float] = {}
    for stem in sorted(count, key=lambda s: (len(s.strip()), s)):
        a, b = count[stem], clean[stem]
        weight = np.log((a + 0.5) / n[1]) - np.log((b + 0.5) / n[0])
        share = n[1] / (n[0] + n[1])
        ratio = 2 * (a * np.log(a / ((a + b) * share)) + (b * np.log(b / ((a + b) * (1 - share))) if b else 0))
        if weight >= odds and ratio >= evidence and not any(stem[:size] in found for size in STEMS if size < len(stem)):
            found[stem] = float(weight)
    # Where one word makes up a stem, only that word is the insult.
    spelled: dict[str, str] = {}
    for word in (stem for stem in count if stem.endswith(" ")):
        stem = next((word[:size] for size in STEMS if word[:size] in found), None)
        if stem and count[word] >= 0.8 * count[stem]:
            spelled[stem] = word
    return {spelled.get(stem, stem): weight for stem, weight in found.items()}


def fit(rows: list[tuple[str, int]], pull: float = 0.02) -> ToxicityModel:
    """Learn stems, then how much each kind of match counts: a logistic regression drawn to the prior."""
    prior = np.array([*PRIOR.values(), -3.0])
    model = ToxicityModel(learn_stems(rows), prior.copy())
    if len({toxic for _, toxic in rows}) < 2:
        return model
    finder = model.finder()
    x = np.array([[*model.matches(text, finder), 1.0] for text, _ in rows])
    y = np.array([toxic for _, toxic in rows], dtype=float)
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))
        gradient = x.T @ (p - y) / len(y) + pull * (model.weights - prior)
        curve = (x.T * (p * (1 - p))) @ x / len(y) + pull * np.eye(len(prior))
        model.weights -= np.linalg.solve(curve, gradient)
    return model


def learn(docs: DataFrame, labels: DataFrame, held_out: Column, sample: int = 2000, max_chars: int = 20_000) -> ToxicityModel:
    """Fit on a bounded sample: per label ``sample`` documents of up to ``max_chars`` characters that are not held out."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    fitting = docs.filter(~F.coalesce(held_out, F.lit(False)) & (F.length("text") <= max_chars)).select("doc_id", "text")
    usable = fitting.select("doc_id").join(known, "doc_id").distinct()
    # Sorted with a limit, a label's documents are cut down in every task before they meet.
    first = [usable.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for label in (0, 1)]
    chosen = first[0].unionByName(first[1])
    return fit(sorted((row.text, row.toxic) for row in fitting.join(chosen, "doc_id").select("text", "toxic").collect()))


def score_documents(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Score every whole text; 1 is surely toxic.

    Takes ``doc_id`` and ``text`` of the documents, ``doc_id`` and ``toxic`` of
    the labels; other columns are ignored. Null and empty texts get the score
    of a text without matches. Repeated rows are scored each. Without usable
    labels there are no stems, and only threats score.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = docs.sparkSession.sparkContext.broadcast(learn(docs, labels, F.col("held_out")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = model.value.finder()
        for batch in slices(batches):
            scores = model.value.score(np.array([model.value.matches(text or "", finder) for text in batch.column("text").to_pylist()]).reshape(-1, len(PRIOR)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    return docs.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows whose text scores under ``threshold``, with all their columns; null texts stay."""
    model = docs.sparkSession.sparkContext.broadcast(learn(docs, labels, F.lit(False)))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = model.value.finder()
        for batch in slices(batches):
            features = np.array([model.value.matches(text or "", finder) for text in batch.column("text").to_pylist()]).reshape(-1, len(PRIOR))
            yield batch.filter(pa.array(model.value.score(features) < threshold))

    return docs.mapInArrow(keep, docs.schema)
