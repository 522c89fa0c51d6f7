"""One ``(spark, tables_dir)`` function per corpus job over the stored tables.

Tokenizer files are looked up in the folder that the environment variable
``TOKENIZER_DIR`` names unless a folder is passed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import bpe, chat, fingerprints, languages, leaks, personal, repeats, secrets, similar, simhash, token_files, vector_codes, whitening
from eventlens.sources.tables import table_path
from eventlens.workspace import run_dir

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
# Appended to each document in token files.
END_OF_DOCUMENT = 2


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer from its file."""
    return bpe.read_definition(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every
    document."""
    coded = bpe.encode_decode(read_documents(spark, tables_dir), read_tokenizer(WORD_VOCABULARY, tokenizers))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_index(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' ids to packed token files, read them back and
    return where each document starts, its length and its checksum."""
    path = run_dir(spark, "token_files")
    token_files.write_token_files(read_documents(spark, tables_dir), read_tokenizer(WORD_VOCABULARY, tokenizers), END_OF_DOCUMENT, path)
    checked = token_files.read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return token_files.with_starts(checked, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def repeated_run_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeated runs of 20 words cover, and the
    digest of the words that stay."""
    cut = repeats.remove_repeats(read_documents(spark, tables_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its class of near copies and its number of links."""
    return similar.similar_classes(read_documents(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document. One document in five, chosen by a
    checksum of its id, is held out of learning to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_documents(spark, tables_dir).select("doc_id", "text", "lang").withColumn("held_out", held_out)
    models = languages.learn(docs.where("not held_out"))
    return languages.identify(docs.drop("lang"), models).select("doc_id", "held_out", "lang_pred", "score", "rejected")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the number of word edits."""
    return leaks.find_leaks(read_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))


def fingerprint_reactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike
    they are."""
    found = fingerprints.compare_with_successors(read_documents(spark, tables_dir))
    return found.withColumn("edited_sha256", F.sha2("edited", 256)).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "edits"
    )


def chat_digests(conversations: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) for training and
    return digests of what the formatted text and its loss mask hold."""
    return chat.read_back(chat.format_conversations(conversations, read_tokenizer(BYTE_VOCABULARY, tokenizers)))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, and the words that disclose it."""
    return personal.report(personal.with_private(read_documents(spark, tables_dir)))


def secret_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return secrets.report(secrets.with_secrets(docs, secrets.learn_ratios(docs)))


def vector_code_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte codes of all stored vectors and what they lose."""
    return vector_codes.compress(spark.read.parquet(table_path(tables_dir, "embeddings")))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint and its group of near copies."""
    return simhash.near_copies(read_documents(spark, tables_dir))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored vectors in directions without correlation."""
    return whitening.whiten(spark.read.parquet(table_path(tables_dir, "embeddings")))
