"""Shared classifier training utilities: the held-out fold and size-limited sampling of labelled documents."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    length,
    lit,
    when,
    xxhash64,
)

from skyledger.llm.rows import text_bytes
from skyledger.llm.shuffles import Store
from skyledger.operators.joins import hint_sort_merge

FOLDS = 5


@dataclass(frozen=True)
class SampleLimit:
    """The maximum number of documents and bytes of text per class in a training sample."""

    rows: int
    text_bytes: int


def held_out() -> Column:
    """Return whether a row is in the evaluation fold (a fifth of all ids). Rows with a null id never are."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(False))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: SampleLimit, store: Store
) -> DataFrame:
    """Return a deterministic sample of full texts (``data``) with their binary ``label`` from ``label_col``.

    Sampling is stratified by label, so a rare class stays represented. ``weight`` is the number of labelled
    documents a row represents, and ``lot`` is a hash used as a sort key. Null ids, null labels and ids with
    conflicting labels are ignored. Documents that share an id are deduplicated to the text that sorts first.
    Texts larger than an eighth of the byte limit are skipped.
    """
    valid_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .where("label = other")
        .join(hint_sort_merge(docs.select("doc_id").distinct()), "doc_id")
    )
    valid_labels = store(
        valid_labels.select("doc_id", "label", xxhash64("doc_id").alias("lot"))
    )
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    negative, positive = (
        valid_labels.where(col("label") == label).orderBy("lot").limit(limit.rows)
        for label in (0, 1)
    )
    label_window = Window.partitionBy("label")
    class_size = when(col("label") == 1, class_counts.get(1, 0)).otherwise(
        class_counts.get(0, 0)
    )
    return store(
        docs.select("doc_id", text_bytes().alias("data"))
        .join(broadcast(negative.unionByName(positive)), "doc_id")
        .groupBy("label", "lot")
        .agg(F.min("data").alias("data"))
        .where(length("data") <= limit.text_bytes // 8)
        .withColumn(
            "bytes_so_far", F.sum(length("data")).over(label_window.orderBy("lot"))
        )
        .where(col("bytes_so_far") <= limit.text_bytes)
        .select(
            "lot",
            "label",
            (class_size / count("*").over(label_window)).alias("weight"),
            "data",
        )
    )
