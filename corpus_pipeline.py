"""From raw documents to token ids for training.

Each stage takes what the one before it kept: documents without a recognised
language go, one document of each group of near copies stays, documents that
hold benchmark items go, secrets are masked, and the rest is encoded. Every
stage is written to the session's shared folder and read again, so a lost
executor costs at most the stage at hand.

    spark-submit corpus_pipeline.py /data/tables /data/out/tokens
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import bpe, jobs, languages, leaks, secrets, similar
from eventlens.sources.tables import table_path
from eventlens.workspace import run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach. Texts that are
    null, have no letters or look like random letters go."""
    found = languages.identify(docs, languages.learn(docs), ("_lang", "_score", "_rejected"))
    return found.where("not _rejected").select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every class of near copies, the one with the smallest
    id. Rows may share an id or have none."""
    path = f"{run_dir(spark, 'near_copies')}/rows"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)  # stored, so that the keys stay
    rows = spark.read.parquet(path)
    classes = similar.similar_classes(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "class_id")
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "_row")
    firsts = rows.select("_row", "doc_id").join(classes, "_row").groupBy("class_id").agg(F.min(order)["_row"].alias("_row"))
    return rows.join(firsts, "_row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``."""
    return leaks.without_leaks(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mask_secret_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` kept true."""
    masked = secrets.mask_secrets(docs, secrets.learn_ratios(docs))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, n_tokens and packed ids of every document."""
    return bpe.encode_decode(docs, jobs.read_tokenizer(jobs.WORD_VOCABULARY)).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("languages", keep_known_languages),
    ("near copies", keep_one_of_each_class),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secret_strings),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    folder = run_dir(spark, "pipeline")
    docs = jobs.read_documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
