"""From raw documents to token ids: five stages that filter, deduplicate, mix and encode a corpus.

Each stage takes a session, the documents that the stage before it kept, and the folder with the
tables labels and documents; all but the last return the columns of documents. The last one reads the
training order from the files of its documents and returns it as a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import bpe_codec, jobs, minhash, mixture, repeats, toxicity
from shoplake.llm.batches import unused
from shoplake.operators.positions import running_start
from shoplake.session import work_path

TOXIC_SCORE = 0.3
# A passage of 51 words has about 310 to 345 bytes in most languages, and over 200 even if its words have three letters.
PASSAGE_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents whose toxicity score reaches ``TOXIC_SCORE``; null and empty texts are scored too."""
    score = unused(docs, "toxicity")
    model = toxicity.fit_toxicity_model(docs, jobs.known_toxicity(jobs.read_table(spark, folder, "labels")))
    scored = toxicity.score_toxicity(docs, model, score=score)
    return scored.where(F.col(score) < TOXIC_SCORE).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree by 80 % or more.

    Rows that share their doc_id, or have none, cannot be told apart by it; of those with the same
    text, one stays. Texts without words are all kept.
    """
    surplus = minhash.near_duplicates(docs, percent=80).where("NOT kept").select("doc_id")
    rest = docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)
    shared = rest.groupBy(F.col("doc_id").alias("_id")).agg(F.count("*").alias("_rows")).where("_rows > 1 OR _id IS NULL").select("_id")
    is_shared = rest["doc_id"].eqNullSafe(shared["_id"])
    return rest.join(shared, is_shared, "left_anti") \
        .unionByName(rest.join(shared, is_shared, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages of ``PASSAGE_BYTES`` or more that occur more than once out of all texts.

    Texts that are equal as a whole count as one, so no text is lost for having a copy.
    """
    left = repeats.remove_repeats(docs, length=PASSAGE_BYTES, spare_copies=True)
    # A passage may start or end inside a character. What is left of it turns into U+FFFD, which is dropped.
    rest = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    text = F.when(F.col("n_removed") > 0, rest).otherwise(F.col("text"))
    return left.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of favoured sources, at most twice, and put all in training order."""
    planned = mixture.plan_mixture(docs, jobs.mix_schedules, least=1.0, most=2.0)
    return mixture.training_order(planned).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, and its 0-based ``position`` in the order in which ``docs`` was written.

    ``docs`` has to be read from files: Spark reads them in any order, but their names and the rows
    in them keep the order of the sorted table that was written.
    """
    # Longer names have larger numbers.
    file = F.struct(F.length("_metadata.file_name"), "_metadata.file_name")
    starts = running_start(docs.groupBy(file.alias("_file")).agg(F.count("*").alias("_rows")), "_file", "_rows", "_start")
    placed = docs.select("doc_id", "source", "text", file.alias("_file"), F.col("_metadata.row_index").alias("_row"))
    encoded = bpe_codec.encode(placed, jobs.tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return encoded.join(F.broadcast(starts), "_file").select(
        "doc_id", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("_start") + F.col("_row")).alias("position"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("source_mixture", mix_sources),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each stage's result is kept as a table."""
    docs = jobs.read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus_{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
