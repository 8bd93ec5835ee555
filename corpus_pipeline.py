"""Builds training batches from raw documents: toxicity filtering, deduplication and sequence packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the input tables. All but the last return the
columns of ``docs``. Edge cases follow the conventions of ``skyledger.llm``: null and blank texts are never filtered
out and reach the packing stage, where they get no batch; null and duplicate ids pass through; and near-duplicate
removal keeps one copy of each duplicate row.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, when

from skyledger.llm.line_dedup import remove_repeated_chunks
from skyledger.llm.near_dedup import drop_near_duplicates
from skyledger.llm.packing import pack_batches
from skyledger.llm.rows import WORD_PATTERN, unwrap_rows, wrap_rows
from skyledger.llm.substring_dedup import remove_repeated_phrases
from skyledger.llm.tables import read_documents, read_labels
from skyledger.llm.toxicity import drop_toxic, train_toxicity_model
from skyledger.llm.training import held_out
from skyledger.session import build_session
from skyledger.sources.scratch import materialize


def _apply_text_removal(
    docs: DataFrame, remove_fn: Callable[[DataFrame], DataFrame], removed_col: str
) -> DataFrame:
    """Apply ``remove_fn``, which lists removals in ``removed_col``. Update ``n_chars`` and drop texts it empties."""
    # Nest the other columns in a struct so that the operator's output columns cannot overwrite them.
    wrapped = wrap_rows(docs, col("doc_id"), col("text"))
    cleaned = remove_fn(
        wrapped.withColumn("row", col("row").withField("text", lit("")))
    )
    has_removals = size(removed_col) > 0
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_columns["n_chars"] = when(has_removals, length).otherwise(
            col("row.n_chars")
        )
    return unwrap_rows(
        cleaned.where(~has_removals | col("text").rlike(WORD_PATTERN)),
        **updated_columns
    )


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a model trained on the labelled input excluding the held-out fold."""
    labels = read_labels(spark, sf_dir).where(~held_out())
    return drop_toxic(docs, train_toxicity_model(read_documents(spark, sf_dir), labels))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate chunks of lines, keeping the first occurrence of each."""
    return _apply_text_removal(docs, remove_repeated_chunks, "removed_chunks")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 13-word phrases that already appear in an earlier document."""
    return _apply_text_removal(docs, remove_repeated_phrases, "removed_spans")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents into sequences and assign each sequence to a batch."""
    return pack_batches(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into training batches.")
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the packed sequences")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output_dir)
