"""Runnable jobs over a folder with the tables documents, labels, pages and embeddings
(``<folder>/<table>.parquet``): each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (
    bpe_codec,
    exact_dedup,
    fill_middle,
    importance,
    language,
    minhash,
    mixture,
    multi_index,
    repeats,
    token_count,
    toxicity,
    vector_dedup,
    warc,
)
from shoplake.session import cut_lineage, work_path
from shoplake.sources.raw import overwrite_table

# Weights of sources in turn, each with a schedule of that mean: rising, falling and steady.
MIX_WEIGHTS = (5, 2, 1)
MIX_SHAPES = ((0.5, 1.5), (1.5, 0.5), (1.0, 1.0))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(key: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by a checksum of its key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def mix_schedules(sources: list) -> dict:
    """Schedules of ``sources`` whose integrals are the mix weights in turn."""
    return {s: [(x, MIX_WEIGHTS[i % 3] * w) for x, w in zip((0.0, 1.0), MIX_SHAPES[i % 3])] for i, s in enumerate(sources)}


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is used in a mix of all sources, first use first."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", mixture.word_count("text").alias("words"))
    planned = mixture.plan_mixture(cut_lineage(docs), mix_schedules, F.col("words"))
    return planned.select("doc_id", "source", "size", "source_size", "target", "taken", F.get("positions", F.lit(0)).alias("position")) \
        .orderBy("position", "doc_id")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in new bundles, and list the records as read back from them."""
    archive = work_path(spark, "page_archive")
    warc.write_archive(read_table(spark, folder, "pages"), archive)
    return warc.read_archive(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of each document, and whether it exceeds 1,024 of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = token_count.count_tokens(docs, tokenizer_path("byte_bpe_50k.json", tokenizers))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return multi_index.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once repeated passages of 400 bytes or more are removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed",
        "n_spans", F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model that has not seen a fifth of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", fold("doc_id", 5) == 0)
    model = language.fit_language_model(docs.where("NOT held_out"))
    return language.identify_language(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def document_encoding(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids, and of the bytes that they decode to."""
    vocabulary = tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizers)
    encoded = bpe_codec.encode(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary).drop("text")
    return bpe_codec.decode(encoded, vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def known_toxicity(labels: DataFrame) -> DataFrame:
    """Toxicity labels without those of the quarter of documents that is held out."""
    return labels.where(fold("doc_id", 4) != 2).select("doc_id", "toxic")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, by a model that has not seen the labels of a quarter of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity_model(docs, known_toxicity(read_table(spark, folder, "labels")))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree by 85 % or more, linked transitively."""
    return minhash.near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"), percent=85)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.93 or more, linked transitively."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, folder, "embeddings"), threshold=0.93)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 % of documents that a draw by likeness to the benchmark texts picks, among all documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return importance.importance_resample(docs, read_table(spark, folder, "benchmark").select("text"))


def fill_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's fill-in-the-middle form, and of the text rebuilt from that form."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return fill_middle.fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restore_text(), 256).alias("restored_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text, and which of them stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", exact_dedup.text_digest("text").alias("text_sha256"))
    return exact_dedup.mark_copies(overwrite_table(docs, work_path(spark, "text_digests"))) \
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
