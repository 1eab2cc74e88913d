"""Secrets, benchmark passages, near-duplicates, repeated passages, language, toxicity and likelihood on small rows."""

import hashlib
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rookery.llm import decontamination, hidden_markov, language, near_duplicates, nearest_codes, repeated_passages, secrets, toxicity
from rookery.session import new_work_dir


def held():
    return F.col("doc_id") % 5 == 1


def test_secrets_need_length_and_checksum():
    body = "A" * 30
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, rest = divmod(value, 62)
        digits = secrets.BASE62[rest] + digits
    # Invented credentials.
    text = f"é Password = 'abcdefghijkl' token: short AKIA{'B' * 14} {'0f' * 8} ghp_{body}{digits} ghp_{'A' * 36}"
    found = secrets.find_secrets(text, secrets.keyword_automaton())
    assert [kind for kind, _, _ in found] == ["assign", "access", "hex", "github"]
    assert text[found[2][1] : found[2][2]] == "0f" * 8
    assert secrets.redact(text, found).count(secrets.MARK) == 4


def test_passages_equal_brute_force(spark):
    random = np.random.default_rng(3)
    texts = [" ".join(random.choice(list("abc"), n)) for n in (0, 2, 5, 30, 200)]
    items = [" ".join(random.choice(list("abc"), n)) for n in (0, 3, 8, 9)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in decontamination.find_passages(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), 4, 8).collect()}
    for i, text in enumerate(texts):
        words, hit, found = text.split(), set(), set()
        for k, item in enumerate(map(str.split, items)):
            size = min(4, len(item))
            for a in range(len(item) - size + 1) if item else []:
                places = [p for p in range(len(words) - size + 1) if words[p : p + size] == item[a : a + size]]
                hit |= {p + j for p in places for j in range(size)}
                found |= {str(k)} if places else set()
        assert (rows[i].n_words, rows[i].n_hit, rows[i]["items"]) == (len(words), len(hit), sorted(found))


def test_cutting_passages_does_not_depend_on_shards(spark):
    part = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    items = [part(name, 20) for name in "abcdef"]
    items += [f"{part('x', 12)} {part('y', 6)}", f"{part('x', 12).split(' ', 6)[6]} {part('y', 12)}"]  # they overlap
    rows = [(0, f"{part('a', 20)} {part('b', 20)} {part('c', 20)} {part('own', 40)}"), (1, f"{part('d', 20)} {part('own', 40)}"),
            (2, f"{part('own', 40)} {part('x', 12)} {part('y', 12)} end"), (3, None), (4, "")]
    docs = spark.createDataFrame([(i, text, len(text or "")) for i, text in rows], "doc_id long, text string, n_chars int")
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for shard_words in (500_000, 20):
        kept = {r.doc_id: r for r in decontamination.remove_passages(docs, items, shard_words=shard_words).collect()}
        assert {i: r.text for i, r in kept.items()} == {1: f" {part('own', 40)}", 2: f"{part('own', 40)}  end", 3: None, 4: ""}
        assert kept[1].n_chars == len(kept[1].text)


def test_all_shards_take_one_python_step(docs):
    items = docs.sparkSession.createDataFrame([(i, f"item{i} " * 12) for i in range(6)], "item_id long, text string")
    for found in (decontamination.remove_passages(docs, items, shard_words=20), decontamination.find_passages(docs, items, shard_words=20)):
        assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_near_duplicates_share_a_class(docs, no_docs):
    for block in (1000, 1):
        classes = Counter((r.doc_id, r.class_id) for r in near_duplicates.duplicate_classes(docs, block=block).collect())
        assert classes == Counter([(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 4), (7, 7), (None, None), (8, 8), (8, 8), (9, 9)])
    assert near_duplicates.duplicate_classes(no_docs).count() == 0
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 7, 8, 9]


def test_different_texts_under_one_id_stay(spark):
    rows = [(1, "one clean text"), (1, "another clean text"), (1, "one clean text"), (2, "Another clean  text"), (3, "a third")]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, "another clean text"), (1, "one clean text"), (3, "a third")]


def test_near_duplicates_when_one_repeats_a_passage(spark):
    rows = []
    for pair in range(20):
        words = [f"p{pair}w{i}" for i in range(400)]
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(words[:180] * 20 + words[180:360]))]
    found = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.class_id) for r in found) == [(i, i // 2 * 2) for i in range(40)]


def test_signatures_estimate_probability_jaccard():
    items = np.arange(1, 41, dtype=np.uint64) * np.uint64(7919)
    a, b = np.r_[0:30], np.r_[10:40]
    weights = np.linspace(1, 3, 40)
    signs = near_duplicates.first_arrivals(np.r_[items[a], items[b]], np.r_[weights[a], weights[b]], np.repeat([0, 1], 30), 2, 4000)
    shared = range(10, 30)
    exact = sum(weights[i] for i in shared) / weights.sum()
    assert abs((signs[0] == signs[1]).mean() - exact) < 0.05


@pytest.mark.parametrize("bucket", [2_000_000, 3])
def test_repeated_passages_equal_brute_force(docs, no_docs, bucket):
    rows = repeated_passages.remove_repeated(docs, bucket_contexts=bucket).collect()
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(text[i : i + 200] for _, text in texts for i in range(len(text) - 199))
    expected = []
    for doc_id, text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            gone[i : i + 200] |= seen[text[i : i + 200]] > 1
        expected.append((doc_id, np.frombuffer(text, np.uint8)[~gone].tobytes()))
    assert sorted(expected, key=str) == sorted(((r.doc_id, bytes(r.kept)) for r in rows), key=str)
    assert repeated_passages.remove_repeated(no_docs).count() == 0


def test_contexts_spread_over_buckets_and_copies_count_once(spark):
    letters = np.random.default_rng(5).integers(97, 123, 100_000).astype(np.uint8)
    _, _, anchors, _ = repeated_passages.contexts(letters, np.array([0, len(letters)]))
    assert np.bincount((anchors >> np.uint64(61)).astype(int), minlength=8).max() < len(anchors) / 4
    text = letters[:2000].tobytes().decode()
    held = [repeated_passages.find_contexts(spark.createDataFrame([(1, text)] * n, "key long, text string").coalesce(1)).first() for n in (1, 50)]
    assert held[0].wholes == held[1].wholes and len(held[1].keys) == 50 * len(held[0].keys)


def test_language_of_clear_texts(spark, no_docs):
    words = {"en": "the house was over there with them", "de": "das Haus steht über der schönen Straße"}
    rows = [(i, None if i == 0 else "12 34" if i == 1 else " ".join(np.random.default_rng(i).permutation(words[lang].split())), lang) for i, lang in enumerate(["en", "de"] * 40)]
    out = language.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string"), held()).collect()
    assert {r.lang_pred for r in out if r.doc_id < 2} == {"und"}
    assert all(r.lang_pred == rows[r.doc_id][2] for r in out if r.doc_id > 1)
    assert language.identify(no_docs.withColumn("lang", F.lit("en")), held()).count() == 0


def test_grammar_reads_clauses():
    model = toxicity.ToxicityModel({"idiot ": 5.0}, np.array([*toxicity.PRIOR.values(), -3.0]))
    score = lambda text: model.score(model.matches(text, model.finder())[None, :])[0]
    assert score("you are an idiot.") > 0.5 > score("you are not an idiot.")
    assert score("he said you are an idiot") < score("you are an idiot") and score("I will kill you") > 0.5
    assert score("the process was kill signal nine") < 0.5 and score("") < 0.5


@pytest.mark.parametrize("bucket", [2_000_000, 10])
def test_likelihood_counts_and_empty_rows(docs, no_docs, bucket):
    rows = hidden_markov.score_texts(docs, held(), bucket_words=bucket).collect()
    learned = [r for r in docs.collect() if r.doc_id is None or r.doc_id % 5 != 1]
    count = Counter(word for r in learned for word in [*(r.text or "").split(), ""])
    base = sorted((r.doc_id or 0, sum(np.log10((count[w] + 0.5) / (count.total() + 0.5 * (len(count) + 1))) for w in [*(r.text or "").lower().split(), ""])) for r in docs.collect())
    assert np.allclose(base, sorted((r.doc_id or 0, r.base_score) for r in rows))
    assert len(rows) == docs.count() and {r.train_tokens for r in rows} == {sum(len((r.text or "").split()) + 1 for r in learned)}
    assert all(r.n_tokens == 1 for r in rows if r.doc_id in (4, 5, 6)) and all(np.isfinite(r.score) for r in rows)
    assert hidden_markov.score_texts(no_docs, held()).count() == 0


def test_recursion_equals_the_sum_over_all_paths():
    random, forms = np.random.default_rng(4), np.array([3, 1, 2, 1, 0])
    start, move, emit = (x / x.sum(axis=-1, keepdims=True) for x in (random.random(3), random.random((3, 3)), random.random((3, 4))))
    total = 0.0
    for path in product(range(3), repeat=len(forms)):
        total += start[path[0]] * np.prod([move[a, b] for a, b in zip(path, path[1:])]) * np.prod([emit[s, x] for s, x in zip(path, forms)])
    assert np.allclose(hidden_markov.Model(start, move, emit).log10(forms, np.array([0, 5])), np.log10(total))


@pytest.mark.parametrize("segment", [1, 2, 3, 100])
def test_training_counts_equal_the_sum_over_all_paths(segment):
    random, texts = np.random.default_rng(6), [[3, 1, 2, 1, 0], [0], [2, 2, 0]]
    start, move, emit = (x / x.sum(axis=-1, keepdims=True) for x in (random.random(3), random.random((3, 3)), random.random((3, 4))))
    starts, moves, emissions = np.zeros(3), np.zeros((3, 3)), np.zeros((3, hidden_markov.FORMS))
    for forms in texts:
        paths = {p: start[p[0]] * np.prod([move[s] for s in zip(p, p[1:])]) * np.prod([emit[s] for s in zip(p, forms)]) for p in product(range(3), repeat=len(forms))}
        for path, chance in paths.items():
            share = chance / sum(paths.values())
            starts[path[0]] += share
            np.add.at(moves, (list(path[:-1]), list(path[1:])), share)
            np.add.at(emissions, (list(path), forms), share)
    found = hidden_markov.Model(start, move, emit).expected(np.concatenate(texts), np.array([0, 5, 6, 9]), segment)
    assert np.allclose(found, np.concatenate((starts, moves.ravel(), emissions.ravel())), atol=1e-5)


def test_training_does_not_depend_on_the_first_block(spark):
    rows = [(i, " ".join(np.random.default_rng(i).permutation(words.split())), False) for i, words in enumerate(["the house was over there", "das Haus steht schon lange"])]
    blocks = hidden_markov.encode(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartitionByRange(2, "doc_id")).checkpoint()
    one, other = (hidden_markov.train(blocks.orderBy(order), np.ones(hidden_markov.FORMS), 2) for order in (F.col("block"), F.col("block").desc()))
    assert blocks.count() == 2 and np.allclose(one.emit, other.emit)


def test_nearest_codes_equal_brute_force(spark):
    signs = np.random.default_rng(1).normal(size=(300, 32))
    vectors = spark.createDataFrame([*((i, x.tolist()) for i, x in enumerate(signs)), (None, [1.0]), (301, None)], "vec_id long, embedding array<double>")
    rows = nearest_codes.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, 5).collect()
    for query in (0, 100, 200):
        distance = ((signs > 0) != (signs[query] > 0)).sum(axis=1)
        assert sorted((int(d), i) for i, d in enumerate(distance) if i != query)[:5] == sorted((r.distance, r.vec_id) for r in rows if r.query_id == query)


def test_secrets_of_all_rows_equal_the_patterns(spark, docs, no_docs):
    # Invented credentials, some too short to count.
    texts = [None, "", "api_key: 'Zz12345678901' and TOKEN=short", "é secret=aaaaaaaaaaaa secret=bbbbbbbbbbbb", "AKIAABCDEFGHIJKLMN AKIASHORT", "0123456789abcdef" * 3 + " cafe", "passwd = " + "x" * 5000]
    patterns = {"assign": (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 2, 12), "access": (r"AKIA[A-Z0-9]+", 0, 18), "hex": (r"[0-9a-f]+", 0, 16)}
    rows = spark.createDataFrame([(i, text, "x") for i, text in enumerate([*texts, texts[3]])], "doc_id long, text string, spans string")
    for found, text in zip(sorted(secrets.scan_secrets(rows).collect()), [*texts, texts[3]]):
        spans = [(m.start(), place, f"{kind}:{m.start()}:{m.end()}") for place, (kind, (pattern, group, least)) in enumerate(patterns.items()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        assert [found.n_assign, found.n_access, found.n_hex] == [sum(place == k for _, place, _ in spans) for k in range(3)]
        assert found.base_sha256 == hashlib.sha256(",".join(x for *_, x in sorted(spans)).encode()).hexdigest()
        assert {x for *_, x in spans} <= set(found.spans.split(","))
    assert secrets.scan_secrets(no_docs).count() == 0 and secrets.redact_secrets(no_docs).count() == 0
    clean = secrets.redact_secrets(rows)
    assert clean.columns == rows.columns and {r.doc_id: r.text for r in clean.collect()}[4] == f"{secrets.MARK} AKIASHORT"
    assert Counter(map(tuple, secrets.redact_secrets(docs).collect())) == Counter(map(tuple, docs.collect()))


def toxic_rows(spark):
    """Made-up texts: half of them insult somebody."""
    fill = [" ".join(np.random.default_rng(i).permutation("the old house by the river was quiet and green".split())) for i in range(80)]
    rows = [(i, f"{fill[i]}. {f'you are {chr(97 + i // 9)}{chr(97 + i % 9)} blorfing' if i % 2 else 'we are at home'}, {fill[-i]}", "x") for i in range(80)]
    return spark.createDataFrame([*rows, (81, None, "x"), (82, "", "x"), (1, rows[1][1], "x")], "doc_id long, text string, score string"), spark.createDataFrame([(i, i % 2, 5) for i in range(80)] + [(81, None, 5), (None, 1, 5)], "doc_id long, toxic int, quality int")


def test_toxic_texts_are_found_and_dropped(spark, no_docs):
    docs, labels = toxic_rows(spark)
    found = toxicity.score_documents(docs, labels, F.col("doc_id") % 5 == 0).collect()
    assert len(found) == 83 and all(r.predicted == (r.doc_id % 2 if r.doc_id < 80 else 0) and 0 <= r.score <= 1 for r in found)
    assert {r.doc_id for r in found if r.held_out} == set(range(0, 80, 5))
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [*range(0, 80, 2), 81, 82]
    assert toxicity.score_documents(docs, labels.limit(0), held()).count() == 83 and toxicity.drop_toxic(no_docs, labels).count() == 0


def test_pipeline_equals_its_stages(spark):
    docs, labels = toxic_rows(spark)
    root = new_work_dir(spark, "corpus")
    item = " ".join(f"item{i}" for i in range(30))
    more = spark.createDataFrame([(100, "a text of its own " + item + " " + " ".join(f"own{i}" for i in range(60)), "x"), (101, "token=abcdefghijklmnop and so on", "x")], docs.schema)  # an invented credential
    tables = {"documents": docs.unionByName(more), "labels": labels, "benchmark": spark.createDataFrame([("b", item)], "item_id string, text string")}
    for name, table in tables.items():
        table.write.parquet(f"{root}/{name}.parquet")
    docs, kept = spark.read.parquet(f"{root}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root)
        kept.append({r.doc_id: r for r in docs.collect()})
    assert [set(x) for x in kept[1:4]] == [{*range(0, 80, 2), 81, 100, 101}] * 3  # null and empty texts are one class
    assert "item" not in kept[2][100].text and kept[3][101].text == f"{secrets.MARK} and so on"
    figures = lambda rows: Counter((r.doc_id, r.piece, r.length, r.ids_crc32) for r in rows)
    assert figures(corpus_pipeline.run(spark, root).collect()) == figures(docs.collect())
