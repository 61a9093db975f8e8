"""The operators applied to whole tables, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import (
    alignment,
    ball_tree,
    bpe,
    language_id,
    license_scan,
    line_dedup,
    mixing,
    quality,
    simhash,
    token_counts,
    vector_dedup,
    vector_topk,
    warc,
)
from tripflow.llm.frames import read_table
from tripflow.sources.fs import fresh_folder


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, two bits."""
    return simhash.near_duplicates(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    encoded = bpe.encode_documents(read_table(spark, folder, "documents"), vocabulary_path(), decoded=True)
    return encoded.select(
        F.col("id").alias("doc_id"), "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the runs of 50 words or more that repeat earlier lines."""
    return line_dedup.drop_repeated_runs(read_table(spark, folder, "documents")).select("doc_id", "text", "removed_lines")


def source_tree() -> dict:
    """Levels of the mix: form of the text (5,000 characters or more are long), language, source."""
    form = F.when(F.char_length("text") >= 5000, "long").otherwise("short")
    return {"domain": form, "language": F.col("lang"), "source": F.col("source")}


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a mix of half the corpus's words: languages by weight, their sources alike."""
    weights = {"domain": {"long": 1, "short": 2}, "language": {"en": 3}}
    return mixing.mix(read_table(spark, folder, "documents"), source_tree(), weights).select("doc_id", "lang", "source", "copies")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that aren't held out.

    Held out are documents whose id, as text, has a CRC-32 that leaves 2 when
    divided by 4. Each document gets its nearest language, however far that is;
    `language` is 'und' where it is too far.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.fit(docs.where(~held_out))
    found = language_id.identify(docs, model).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), F.col("nearest").alias("lang_pred"), "score", "language")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    docs = read_table(spark, folder, "documents")
    return quality.judge(docs, quality.fit(docs)).withColumnRenamed("id", "doc_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others, in steps of 1/256."""
    found = vector_topk.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)
    return found.withColumnRenamed("id", "vec_id")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all vectors with equal labels, with the recall that an audit measured."""
    found, recall = vector_dedup.near_duplicates(read_table(spark, folder, "embeddings"), cosine=0.93)
    return found.withColumnRenamed("id", "vec_id").withColumn("audited_recall", F.lit(recall))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph of the documents that is a licence notice, with its family."""
    docs = read_table(spark, folder, "documents")
    return license_scan.scan(docs, license_scan.fit(docs)).withColumnRenamed("id", "doc_id")


def tokens_per_line(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of the documents; a token across two lines belongs to the first."""
    found = token_counts.count_tokens(read_table(spark, folder, "documents"), vocabulary_path("byte_bpe_50k.tiktoken"), rule="first")
    return found.withColumnRenamed("id", "doc_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back: its payload's size and digest, and what it revisits."""
    archives = fresh_folder(spark, "archives") + "/pages"
    warc.write_archives(read_table(spark, folder, "pages"), archives)
    found = warc.read_archives(spark, archives).where("problem is null")
    return found.select(
        F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("bigint").alias("refers_to")
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 highest-scoring documents for every benchmark item."""
    found = ball_tree.rank(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=50)
    return found.withColumnsRenamed({"query_id": "item_id", "id": "doc_id"})


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level BPE and a SentencePiece vocabulary meet in every document."""
    found = alignment.align_documents(read_table(spark, folder, "documents"), vocabulary_path(), vocabulary_path("piece_bpe_32k.model"))
    return found.withColumnRenamed("id", "doc_id")
