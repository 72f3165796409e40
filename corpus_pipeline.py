"""Turn a folder's documents into packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugekit.llm import decontamination, line_dedup, near_duplicates, packing, quality
from gaugekit.llm.storage import materialize
from gaugekit.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the labels in the folder."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    rejected = quality.score_quality(docs, model).filter("predicted = 0").select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(rejected, docs["doc_id"] == rejected["_rejected"], "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that an earlier document has out of the texts, and documents of which nothing is left."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    return cleaned.filter(F.coalesce(F.trim("text"), F.lit("")) != "")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the folder's benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, with each piece's place in a sequence of 2048 tokens."""
    return packing.place(packing.tokenize(docs, packing.default_tokenizer()))


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to documents; each one's result is written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
