"""Jobs that apply each operator to a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import (
    alignment, exact_dedup, language_id, lm_scoring, mixing, near_dedup, packing, quality, sharding, token_files, url_filter, vector_search)
from tripflow.session import materialize, work_dir

SHARDS = 40
SOURCE_WEIGHTS = [3, 1, 2]
SEQUENCE_TOKENS = 2048
NEIGHBOURS = 20
#: Texts less likely to be good than this count as bad.
GOOD_ENOUGH = 0.3
#: (verdict, host, path prefix)
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the data folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 40 near equal ones, and its slot there."""
    text = F.coalesce("text", F.lit(""))
    sized = materialize(read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), sharding.shard_key(F.col("text"), F.col("doc_id")).alias("key")))
    return sharding.shard_by_bytes(sized, "key", "size", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts, and whether it is the one to keep."""
    return exact_dedup.find_copies(read_table(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    sized = mixing.measured(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixing.sample_mix(sized, "size", "source", "doc_id", SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    pieces = packing.cut_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), 1, SEQUENCE_TOKENS, special=True)
    pieces = materialize(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
    return packing.pack(pieces, SEQUENCE_TOKENS)


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by what is known of its aliases."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = language_id.in_fold(F.col("doc_id"), 3, 1)
    model = language_id.fit_languages(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates by two-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), words=2)


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = vector_search.quantize(read_table(spark, folder, "embeddings"))
    return vector_search.top_matches(vectors, F.col("vec_id") % 20 == 0, NEIGHBOURS)


def store_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as packed files, and list what the files hold."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), 0, special=True)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learnt from six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = language_id.in_fold(F.col("doc_id"), 7, 2)
    scored = lm_scoring.score_texts(docs, ~held_out, "lang")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def rate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    held_out = language_id.in_fold(F.col("doc_id"), 5, 0)
    model = quality.fit_quality(docs.join(labels, "doc_id").where(~held_out))
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"))


def link_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens stand for each other in every document, and how usual that is in the corpus."""
    return alignment.link_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
