"""Bounded samples of labelled documents, and the fold that is held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 3
HELD_OUT_FOLD = 1


def in_fold(doc_id: Column, folds: int = FOLDS, fold: int = HELD_OUT_FOLD) -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id as text. A null id does not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def usable_labels(labels: DataFrame, label: str) -> DataFrame:
    """doc_id and label (0 or 1) of every labelled document outside the held-out fold.

    Other label values and null ids are left out; of repeated labels of one document the larger counts.
    """
    return (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~in_fold(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Texts and labels of documents with a usable label, at most per_class of each label.

    Which ones is decided by a hash of the id, so the sample is the same on every run.
    """
    usable = usable_labels(labels, label)
    chosen = [usable.filter(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id").select("doc_id", "text", "label")
