"""Predefined queries taking ``(spark, data_dir)``. Each runs one operator over the corpus and reports the results."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    concat,
    expr,
    floor,
    left,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from skyledger.llm.bpe import Vocabulary, round_trip
from skyledger.llm.fingerprints import (
    fingerprint,
    tanimoto_similarity,
    to_hex,
    with_fingerprints,
)
from skyledger.llm.licenses import scan_licenses
from skyledger.llm.line_dedup import remove_repeated_chunks
from skyledger.llm.near_dedup import SimilarityConfig, near_duplicate_classes
from skyledger.llm.neighbours import with_next_row
from skyledger.llm.packing import pack_batches
from skyledger.llm.quality import assess_quality, train_quality_model
from skyledger.llm.rows import text_or_empty
from skyledger.llm.substring_dedup import remove_repeated_phrases
from skyledger.llm.suffix_dedup import remove_repeated_bytes
from skyledger.llm.tables import read_documents, read_labels
from skyledger.llm.toxicity import (
    TOXICITY_THRESHOLD,
    score_toxicity,
    train_toxicity_model,
)
from skyledger.llm.training import held_out


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings, including first occurrences, and return per-document statistics."""
    deduplicated = remove_repeated_bytes(_read_texts(spark, data_dir), keep_first=False)
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return deduplicated.select(
        "doc_id",
        (length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def hyperminhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using two-word shingles and a similarity threshold of 0.8."""
    return near_duplicate_classes(
        _read_texts(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def ngram_quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on labelled documents and return each document's metrics, score and filter decision."""
    docs = _read_texts(spark, data_dir)
    return assess_quality(
        docs, train_quality_model(docs, read_labels(spark, data_dir).where(~held_out()))
    ).drop("text")


QUALITY_MEASURES_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
words AS (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
),
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(8) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def multiset_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and its similarity to an edited copy and to an unrelated document.

    The unrelated document is the next by descending id. The edit replaces the last third with that document's prefix.
    """
    docs = with_fingerprints(
        _read_texts(spark, data_dir).withColumn("text", text_or_empty())
    )
    n_chars = length("text")
    edit_length = floor(n_chars / 3).cast("int")
    edited = concat(left("text", n_chars - edit_length), left("next.text", edit_length))
    return (
        with_next_row(docs, "text", "fingerprint")
        .withColumn("edited", edited)
        .withColumn("edited_fingerprint", fingerprint(col("edited")))
        .select(
            "doc_id",
            n_chars.cast("long").alias("n_chars"),
            sha2("edited", 256).alias("edited_sha256"),
            to_hex(col("fingerprint")).alias("fingerprint"),
            to_hex(col("edited_fingerprint")).alias("edited_fingerprint"),
            tanimoto_similarity(col("fingerprint"), col("edited_fingerprint")).alias(
                "near_edited"
            ),
            tanimoto_similarity(col("fingerprint"), col("next.fingerprint")).alias(
                "near_next"
            ),
        )
    )


def line_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks that occur earlier in the corpus, and return each document's text and removed ranges."""
    deduplicated = remove_repeated_chunks(_read_texts(spark, data_dir))
    n_removed = aggregate(
        "removed_chunks",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return deduplicated.select(
        "doc_id", n_removed.alias("n_removed_lines"), "removed_chunks", "text"
    )


def length_bucket_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents as sequences of up to 2,048 words, in 16 length buckets and batches of 65,536 words."""
    return pack_batches(_read_texts(spark, data_dir))


def license_template_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license phrases in each document and the notice templates that its blocks match."""
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.first_word").alias("first_word"),
        array_max("phrases.first_word").alias("last_word"),
        col("phrase_labels").alias("base_labels"),
        "labels",
        "score",
        "matches",
    )


LICENSE_PHRASES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
words AS (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM split),
places AS (
    SELECT doc_id, place, CASE
        WHEN [word, lead(word) OVER ahead] = ['cc', 'by'] THEN 'cc-by'
        WHEN [word, lead(word) OVER ahead, lead(word, 2) OVER ahead] = ['general', 'public', 'license'] THEN 'gpl'
        WHEN [word, lead(word) OVER ahead, lead(word, 2) OVER ahead] = ['all', 'rights', 'reserved'] THEN 'reserved'
    END AS label
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""


def phrase_automaton_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word phrases that occur in an earlier document, and return per-document statistics."""
    deduplicated = remove_repeated_phrases(_read_texts(spark, data_dir))
    normalized_text = trim(
        regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


PHRASE_AUTOMATON_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
words AS (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM split),
phrases AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
copies AS (SELECT *, phrase IS NOT NULL AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS copied FROM phrases),
covered AS (
    SELECT *, bool_or(copied) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM copies
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def noisy_or_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and offending sentences, from a model trained without the held-out labels."""
    docs = _read_texts(spark, data_dir)
    model = train_toxicity_model(docs, read_labels(spark, data_dir).where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "offending_sentences",
    )


def bpe_automaton_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Hash each document's token ids and decoded text. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    vocabulary = Vocabulary(
        spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    return round_trip(_read_texts(spark, data_dir), vocabulary).select(
        "doc_id",
        expr("length(token_bytes) DIV 4").alias("n_tokens"),
        sha2("token_bytes", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
