"""Token counts of whole texts, with a store of the counts that are already known.

A count depends on the text as the tokenizer reads it and on the tokenizer, so
the digests of both are its key. Texts whose key is stored are not encoded
again. Of the others each distinct text is encoded once, and its count joins
the store, where the next run finds it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize, table_exists, table_path
from .lookup import attach
from .texts import slices
from .tokens import PieceEncoder, piece_encoder

STORE = "token_counts"


def content_digest(text: Column) -> Column:
    """A digest that texts share when a sentencepiece model reads them alike: null is empty, and its mark for a blank is a blank."""
    return F.unhex(F.sha2(F.replace(F.coalesce(text, F.lit("")), F.lit(PieceEncoder.BLANK), F.lit(" ")), 256))


def stored_counts(docs: DataFrame, store: str, version: str) -> DataFrame:
    """One row per text whose count is stored for this version of the tokenizer."""
    spark, columns = docs.sparkSession, "digest binary, n_tokens long, tokenizer string"
    stored = spark.read.schema(columns).parquet(table_path(store, STORE)) if table_exists(spark, store, STORE) else spark.createDataFrame([], columns)
    # Two runs at once may both have stored a text.
    return stored.filter(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, model: bytes, store: str, limit: int = 4096) -> DataFrame:
    """The number of tokens of every whole text under a sentencepiece model, and whether it exceeds ``limit``.

    Takes ``doc_id`` and ``text``; other columns are ignored. A null text is
    empty and has no tokens. Each input row gives one row, repeated rows and
    rows without an id too. ``store`` is the folder of the stored counts, which
    may be new; what is counted here is added to it. A run that fails halfway
    leaves only right counts there.
    """
    version = hashlib.sha256(model).hexdigest()
    docs = docs.select(F.col("doc_id").cast("long"), "text", content_digest(F.col("text")).alias("digest"))
    keyed = materialize(docs.select("doc_id", "digest", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")), "digests")
    # One document stands for all that share its text.
    first = keyed.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).join(stored_counts(docs, store, version), "digest", "left_anti")
    missing = materialize(first.selectExpr("digest AS missing", "doc_id AS first_id"), "missing")
    chosen = docs.join(missing.hint("shuffle_hash"), (F.col("digest") == F.col("missing")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = piece_encoder(model)
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(map(len, encode(batch.column("text").to_pylist())), pa.int64())], ["digest", "n_tokens"])

    found = chosen.select("digest", "text").mapInArrow(count, "digest binary, n_tokens long").dropDuplicates(["digest"])  # rows may repeat as a whole
    found.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(table_path(store, STORE))
    return attach(keyed, stored_counts(docs, store, version), "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
