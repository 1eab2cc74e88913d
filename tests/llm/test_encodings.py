"""Token counts, aligned tokens and compressed vectors against plain Python on small rows."""

import hashlib
import os
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rookery.llm import lookup, token_alignment, token_counts, vector_codes
from rookery.llm.tokens import PieceEncoder, tokenizer_json, tokenizer_model
from rookery.session import new_work_dir
from rookery.sources.tables import read_table

PIECES, BYTES = "piece_bpe_32k.model", "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_proto=tokenizer_model(PIECES))


def test_long_texts_give_the_same_pieces_in_parts(pieces):
    texts = ["", None, " ", "a", "two  words ", "a▁b ▁ c\n d  ", "wordwithoutblank" * 9, " \n" * 30, "ßé 日本 \U0001f600 x" * 5]
    for part in (1, 3, 10):
        assert list(PieceEncoder(tokenizer_model(PIECES), part)(texts)) == [pieces.encode(text or "") for text in texts]


def test_counts_come_from_the_store_the_second_time(spark, docs, no_docs, pieces):
    store, model = new_work_dir(spark, "token-counts"), tokenizer_model(PIECES)
    expected = Counter((r.doc_id, len((r.text or "").encode()), n := len(pieces.encode(r.text or "")), n > 500) for r in docs.collect())
    for _ in range(2):
        assert Counter(map(tuple, token_counts.count_tokens(docs, model, store, 500).collect())) == expected
        stored = read_table(spark, store, token_counts.STORE).collect()
        assert len(stored) == len({r.text or "" for r in docs.collect()})  # each text once, also after the second run
    more = docs.limit(0).union(spark.createDataFrame([(1, "a new text", "x", 0), (2, None, "x", 0)], docs.schema))
    assert token_counts.count_tokens(more, model, store).count() == 2
    assert read_table(spark, store, token_counts.STORE).count() == len(stored) + 1
    assert token_counts.count_tokens(no_docs, model, store).count() == 0
    assert token_counts.count_tokens(no_docs, model, new_work_dir(spark, "token-counts")).count() == 0


def test_frequent_keys_are_joined_once(spark):
    rows = spark.createDataFrame([(i, 0 if i % 3 == 0 else i) for i in range(300)], "id long, key long")
    facts = spark.createDataFrame([(i, i * 7) for i in range(300)], "key long, value long")
    found = lookup.attach(rows, facts, "key", 20).collect()
    assert sorted((r.id, r.value) for r in found) == [(i, 0 if i % 3 == 0 else i * 7) for i in range(300)]


def aligned_by_hand(texts, pieces):
    tokenizer = Tokenizer.from_str(tokenizer_json(BYTES))
    tokenizer.encode_special_tokens = True
    marks, documents, rows = token_alignment.byte_values(), Counter(), []
    for text in texts:
        spans = [[], []]
        if text:
            for side, ids in enumerate((tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text))):
                at, spelled = 0, b""
                for i in ids:
                    piece = tokenizer.id_to_token(i) if side == 0 else pieces.id_to_piece(i)
                    own = bytes(marks[x] for x in piece) if side == 0 else bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
                    spans[side].append((i, at, at + len(own)))
                    at, spelled = at + len(own), spelled + own
                if spelled != (" " + text).encode():
                    spans = [[], []]
                    break
        a, b = spans
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        documents.update(set(links))
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = ["|".join(",".join(str(i) for i, low, high in side if before <= low and high <= cut) for side in spans) for before, cut in zip([0, *cuts], cuts)]
        rows.append((len(a), len(b), len(groups), links, ";".join(groups)))
    best = defaultdict(int)
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    return [(n_a, n_b, n_groups, len(links), sum(documents[x] == best[x[0]] for x in links), sum(documents[x] for x in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            for n_a, n_b, n_groups, links, groups in rows]


def test_alignment_equals_brute_force(spark, no_docs, pieces):
    texts = [None, "", " ", "It's over there, isn't it?", "It's over there, isn't it?", "naïve Straße  1234567\n\tfin<|endoftext|> </s>", "a▁b", "日本語 \U0001f600­", "there over it " * 40]
    rows = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, links int")
    found = token_alignment.align_tokens(rows, tokenizer_json(BYTES), tokenizer_model(PIECES)).collect()
    assert [tuple(r)[1:] for r in sorted(found)] == aligned_by_hand(texts, pieces)
    assert token_alignment.align_tokens(no_docs, tokenizer_json(BYTES), tokenizer_model(PIECES)).count() == 0


def test_blocks_are_aligned_in_parts(monkeypatch):
    steps, coalesce = [], token_alignment.coalesce
    monkeypatch.setattr(token_alignment, "coalesce", lambda a, b: steps.append(int(a.sum())) or coalesce(a, b))
    monkeypatch.setattr(TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    run = token_alignment.align(SimpleNamespace(mapInArrow=lambda run, schema: run), tokenizer_json(BYTES), tokenizer_model(PIECES))
    texts = ["over it and there " * 500] * 50
    blocks = list(run(iter([pa.RecordBatch.from_pydict({"doc_id": list(range(50)), "text": texts})])))
    assert len(blocks) == 1 and sum(steps) == sum(len(text) + 1 for text in texts)
    assert max(steps) <= token_alignment.PART_BYTES + 50  # and a blank in front of each text


def compressed_by_hand(rows, parts, entries, rounds):
    kept = sorted((i, [int(np.floor(4096 * x)) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and np.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = lambda v: [v[p * width : (p + 1) * width] for p in range(parts)]
    books = [[cut(v)[p] for _, v, _ in kept[:entries]] for p in range(parts)]
    far = lambda x, y: sum((a - b) ** 2 for a, b in zip(x, y))
    nearest = lambda: [[min(range(len(books[p])), key=lambda e: (far(part, books[p][e]), e)) for p, part in enumerate(cut(v))] for _, v, _ in kept]
    for _ in range(rounds):
        codes = nearest()
        for p in range(parts):
            for e in range(len(books[p])):
                own = [cut(v)[p] for (_, v, _), code in zip(kept, codes) if code[p] == e]
                if own:
                    books[p][e] = [sum(column) // len(own) for column in zip(*own)]
    codes = nearest()
    errors = [sum(far(part, books[p][code[p]]) for p, part in enumerate(cut(v))) for (_, v, _), code in zip(kept, codes)]
    of_label = Counter()
    for (_, _, label), error in zip(kept, errors):
        of_label[label] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return [(i, "".join(f"{c:02x}" for c in code), error, of_label[label], digest) for (i, _, label), code, error in zip(kept, codes, errors)]


@pytest.mark.parametrize("n", [3, 200])
def test_compression_equals_brute_force(spark, n):
    random = np.random.default_rng(n)
    rows = [(i, random.normal(0, 0.2, 8).round(2).tolist(), None if i % 5 == 0 else int(i % 3)) for i in range(n)]
    rows += [(n, None, 1), (n + 1, [0.5] * 7 + [None], 1), (n + 2, [float("nan")] * 8, 1), (n + 3, [float("inf")] * 8, 1), (n + 4, rows[0][1], 1)]
    vectors = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<double>, label int, code string").repartition(3)
    assert sorted(map(tuple, vector_codes.compress(vectors, 4, 5, 3).collect())) == compressed_by_hand(rows, 4, 5, 3)


def test_no_vectors(spark):
    assert vector_codes.compress(spark.createDataFrame([(1, None, None)], "vec_id long, embedding array<float>, label int")).count() == 0


def test_compression_of_stored_vectors(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    vectors = read_table(spark, root, "embeddings")
    expected = compressed_by_hand([(r.vec_id, r.embedding, r.label) for r in vectors.collect()], 8, 16, 6)
    assert sorted(map(tuple, vector_codes.compress(vectors).collect())) == expected
