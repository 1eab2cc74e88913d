"""The corpus jobs with their production parameters, each over whole tables of one folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import read_table
from . import codes, decontamination, hidden_markov, language, near_duplicates, nearest_codes, packing, repeated_passages, secrets, token_alignment, token_counts, toxicity, vector_codes
from .tokens import tokenizer_json, tokenizer_model


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_json("word_bpe_49k.json"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids as directly addressable codes and read the files back."""
    path = new_work_dir(spark, "codes")
    codes.write_codes(read_table(spark, root, "documents"), path, tokenizer_json("byte_bpe_50k.json"))
    return codes.read_documents(spark, path)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in every document."""
    return secrets.scan_secrets(read_table(spark, root, "documents"))


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """The words of every document that stand in a passage of ten words of a benchmark item."""
    return decontamination.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def id_remainder(parts: int) -> Column:
    """The checksum of a document's id modulo ``parts``, which splits documents into folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def text_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from learning."""
    return language.identify(read_table(spark, root, "documents"), id_remainder(4) == 2)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document; a fifth of the labels is held out from learning."""
    return toxicity.score_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"), id_remainder(5) == 0)


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates of every document: five-word shingles, similarity 0.8."""
    return near_duplicates.duplicate_classes(read_table(spark, root, "documents"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """The probability of every document under the language model; a fifth of the documents is held out from learning."""
    return hidden_markov.score_texts(read_table(spark, root, "documents"), id_remainder(5) == 1)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100, among all vectors."""
    return nearest_codes.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def unrepeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without passages of 200 bytes that the corpus repeats."""
    return repeated_passages.remove_repeated(read_table(spark, root, "documents")).drop("kept")


def text_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of every document, counted into a new store."""
    return token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_model("piece_bpe_32k.model"), new_work_dir(spark, "token-counts"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document."""
    return token_alignment.align_tokens(read_table(spark, root, "documents"), tokenizer_json("byte_bpe_50k.json"), tokenizer_model("piece_bpe_32k.model"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector as eight codes of four bits."""
    return vector_codes.compress(read_table(spark, root, "embeddings"))
