"""Packing and token files against direct encoding."""

import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from rookery.llm import codes, packing
from rookery.llm.tokens import Encoder, tokenizer_json
from rookery.session import new_work_dir


def encoded(docs, name):
    tokenizer = Tokenizer.from_str(tokenizer_json(name))
    return [(row.doc_id, [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]) for row in docs.collect()]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("units", [4, 1000])
def test_new_words_are_encoded_without_offsets(units):
    encode = Encoder(tokenizer_json("word_bpe_49k.json"), units)
    tokenizer, asked = encode.tokenizer, []

    class Recorder:
        def encode_batch_fast(self, words, **options):
            asked.extend(words)
            return tokenizer.encode_batch_fast(words, **options)

    encode.tokenizer = Recorder()
    texts = ["a red fox", "a red hen", None, "one more fox", "a red fox"]
    assert list(encode(texts)) == [np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert units == 4 or sorted(asked) == ["a", "fox", "hen", "more", "one", "red"]


def test_files_return_every_token(spark, docs):
    path = new_work_dir(spark, "codes")
    codes.write_codes(docs, path, tokenizer_json("byte_bpe_50k.json"), segment_tokens=500)
    rows = codes.read_documents(spark, path).orderBy("start").collect()
    expected = encoded(docs, "byte_bpe_50k.json")
    assert sorted((len(ids), checksum(ids)) for _, ids in expected) == sorted((r.n_tokens, r.ids_crc32) for r in rows)
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    assert [r.doc_id for r in rows] == sorted((i for i, _ in expected), key=lambda i: -1 if i is None else i)
    third = next(r for r in rows if r.doc_id == 3)
    some = codes.read_range(spark, path, third.start + 2, third.start + 9).orderBy("place").collect()
    assert [r.token_id for r in some] == next(ids for i, ids in expected if i == 3)[2:9]


def test_codes_of_all_sizes():
    ids = np.array([0, 255, 256, 65535, 65536, 2**32 - 1] * 50, np.uint32)
    assert (codes.Codes(codes.pack(ids)).at(np.arange(len(ids))[::-1]) == ids[::-1]).all()


@pytest.mark.parametrize("per_partition", [3, 1000])
def test_packing_keeps_every_piece_once(docs, per_partition):
    rows = packing.pack_documents(docs, tokenizer_json("word_bpe_49k.json"), 64, per_partition).collect()
    pieces = [(i, at // 64, at, checksum(ids[at : at + 64])) for i, ids in encoded(docs, "word_bpe_49k.json") for at in range(0, len(ids), 64)]
    assert sorted(pieces, key=str) == sorted(((r.doc_id, r.piece, r.start, r.ids_crc32) for r in rows), key=str)
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [offset for offset, _ in own] == [sum(length for _, length in own[:k]) for k in range(len(own))]
        assert sum(length for _, length in own) <= 64


def test_packing_bounds_every_partition(spark):
    sizes = np.random.default_rng(2).integers(18, 28, 600).tolist()
    docs = spark.createDataFrame([(i, " ".join(["the"] * n)) for i, n in enumerate(sizes)], "doc_id long, text string")
    rows = packing.pack_documents(docs, tokenizer_json("word_bpe_49k.json"), 64, 60).collect()
    assert sorted(r.doc_id for r in rows) == list(range(600))
    assert max(Counter(r.sequence_id >> 32 for r in rows).values()) < 120
    filled = Counter()
    for r in rows:
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 64


def test_bound_counts_halves():
    assert packing.lower_bound(np.array([51, 51, 51, 10]), 100) == 3


def test_empty_tables(spark, no_docs):
    path = new_work_dir(spark, "codes")
    codes.write_codes(no_docs, path, tokenizer_json("byte_bpe_50k.json"))
    assert codes.read_documents(spark, path).count() == 0
    assert packing.pack_documents(no_docs, tokenizer_json("word_bpe_49k.json")).count() == 0
