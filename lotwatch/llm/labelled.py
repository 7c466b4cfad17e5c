"""Select labelled examples for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.scaling.workspace import written_table


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a row belongs to ``fold``, based on the CRC-32 of ``doc_id`` as a string."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for up to ``max_examples`` labelled documents.

    Documents with the lowest id hashes are selected, so the sample is uniform and deterministic.
    Null ids and labels other than 0 and 1 are ignored. If a document has multiple labels or
    texts, the maximum of each is used.
    """
    sampled_labels = written_table(
        labels.filter(F.col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return written_table(
        examples.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )
