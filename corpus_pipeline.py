"""From raw documents to token ids: quality, repeated lines, near-duplicates, source mix, encoding.

Each stage takes (spark, docs, folder) and returns a DataFrame, which run()
writes and reads again before the next one, so that a lost executor never costs
more than the stage at hand. All stages but the last return the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import bpe, jobs, line_dedup, mixing, quality, simhash
from tripflow.llm.frames import cut
from tripflow.sources.fs import fresh_folder


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on these documents, keeps."""
    return quality.keep_good(docs, quality.fit(docs))


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that repeat earlier ones; those that held nothing else go."""
    cleaned = line_dedup.drop_repeated_runs(docs)
    left = cleaned.where((F.col(cleaned.columns[-1]) == 0) | F.col("text").rlike("\\S")).select(*docs.columns)
    return left.withColumn("n_chars", F.char_length("text").cast("bigint"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Null ids come last, and a digest of the whole row decides between equal ids.
    """
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*docs.columns).alias("row"))
    groups = simhash.near_duplicates(docs.select(place.alias("place"), "text"), id_column="place")
    first = cut(groups.where("id = component_id").groupBy("id").agg(F.count("*").alias("n")))
    once = docs.join(first.where("n = 1"), place == F.col("id"), "left_semi")
    return once.union(docs.join(first.where("n > 1"), place == F.col("id"), "left_semi").dropDuplicates())


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Four fifths of all words, with sources of a language as even as their supply allows.

    No document is taken twice, since the stage before has just removed copies.
    """
    return mixing.mix(docs, jobs.source_tree(), {}, budget_share=0.8, max_epochs=1).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to."""
    return bpe.encode_documents(docs, jobs.vocabulary_path(), decoded=True).toDF("doc_id", "n_tokens", "token_ids", "text")


STAGES = [
    ("quality classifier", good_texts),
    ("line dedup", new_lines),
    ("SimHash near-dedup", one_of_each),
    ("source mix", mixed_sources),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
