"""Jobs that apply the text operators to whole tables of a folder.

Each takes the session and the folder that holds documents, labels, pages, embeddings, benchmark
and conversations as <name>.parquet, and returns a compact table of results keyed by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugekit.llm import byte_pairs, class_language_model, decontamination, html_extraction, line_dedup, near_duplicates, packing, quality, toxicity, vector_codes, vector_search
from gaugekit.sources.tables import read_table


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens.

    ids_crc32 is the checksum of the piece's ids, so a reader of the packed ids can verify them.
    """
    pieces = packing.tokenize(read_table(spark, tables_dir, "documents"), packing.default_tokenizer())
    checked = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.place(checked).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones that are not held out."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones that are not held out."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return quality.score_quality(docs, quality.fit_quality(docs, labels))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each benchmark item found in each document, one row for a pair; clean documents have none."""
    return decontamination.find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_extraction.extract_main_text(read_table(spark, tables_dir, "pages"))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that an earlier document, or itself further up, has."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document's text is under a class-based language model of the corpus."""
    return class_language_model.score_texts(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return vector_search.nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as four bytes, with the error this makes."""
    return vector_codes.coded_vectors(read_table(spark, tables_dir, "embeddings"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each document has, with checksums of the tokens and of the text decoded from them."""
    return byte_pairs.round_trip_digests(read_table(spark, tables_dir, "documents"), byte_pairs.read_ranks())
