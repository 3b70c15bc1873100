"""The corpus operators applied to the whole tables of a folder.

Every job takes a session and the folder holding ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlens.llm import (ann_partitions, collocations, context_mixing, fertility, fill_middle,
                          language_id, packing, piece_sampling, repeated_passages, simhash,
                          token_files, url_filter)
from acctlens.session import work_dir

URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"),
             ("allow", "org/fr/")]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _id_remainder(divisor: int) -> Column:
    """Splits documents by the CRC-32 of their id as text, evenly and for good."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(_id_remainder(7) == 2, F.lit(False))
    scores = context_mixing.score_texts(docs, context_mixing.learn(docs.where(~held_out)),
                                        is_learned=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score", "bits_per_byte")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(_id_remainder(4) == 2, F.lit(False))
    model = language_id.learn(docs.where(~held_out))
    return language_id.predict(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts, vocabulary measures and verdict per document."""
    found = fertility.measure_texts(_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", "base_failed", "kept", "script",
                        "chars_per_token", "byte_fallback_share", "token_entropy")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(_table(spark, root, "documents"),
                                   shingle_words=4, max_bits=4)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    return packing.pack(_table(spark, root, "documents"), size=4096, end_id=2)


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to coded files and report on them from there."""
    path = work_dir(spark, "tokens")
    token_files.write_tokens(_table(spark, root, "documents"), path, end_id=0)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed, by host rules or else by its words."""
    return url_filter.judge_urls(_table(spark, root, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return ann_partitions.nearest_neighbours(_table(spark, root, "embeddings"),
                                             F.col("vec_id") % 100 == 0, k=10)


def sampled_pieces(spark: SparkSession, root: str) -> DataFrame:
    """A sampled segmentation of every document, and whether it decodes to the text."""
    encoded = piece_sampling.encode_texts(_table(spark, root, "documents"))
    return encoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "lossless")


def fill_middle_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut between lines and rearranged, with proof that it can be restored."""
    found = fill_middle.restore_texts(fill_middle.fill_middle(_table(spark, root, "documents")))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2("restored", 256).alias("restored_sha256"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 50 words that came before."""
    found = repeated_passages.cut_repeats(_table(spark, root, "documents"), window=50)
    return found.select("doc_id", "n_words", "n_removed",
                        F.sha2("kept_text", 256).alias("kept_sha256"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of each language, among those that occur 100 times."""
    return collocations.collocations(_table(spark, root, "documents"), min_count=100, top=2000)
