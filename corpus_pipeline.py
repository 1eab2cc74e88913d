"""From raw documents to packed training sequences: five stages, each written before the next one reads it.

Stages read ``doc_id`` and ``text`` and pass all other columns on, whatever their
names, up to packing, which returns one row per piece of a sequence. Null texts,
empty ones and texts without words count as copies of each other, so one of them
stays; it packs as an end token. Rows that repeat as a whole are copies, too. Rows
without an id all stay. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookery.llm import decontamination, near_duplicates, packing, secrets, toxicity
from rookery.llm.tokens import tokenizer_json
from rookery.sources.tables import materialize, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity grammar rejects go."""
    return toxicity.drop_toxic(docs, read_table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near-duplicates stays."""
    return near_duplicates.keep_one_of_each(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Benchmark passages are cut out; documents that consist mostly of them go."""
    return decontamination.remove_passages(docs, read_table(spark, root, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Secrets are replaced by a mark."""
    return secrets.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """What is left fills sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_json("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmarks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
