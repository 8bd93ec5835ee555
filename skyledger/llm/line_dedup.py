"""Removes blocks of lines that recur in the corpus, such as menus and footers, with built-in functions only.

A rolling hash over the hashes of the last few lines proposes where a chunk ends, and a border is skipped if it would
leave too short a chunk. Copies of a block thus fall into step and are cut in the same places wherever they stand in
a document. Only at its edges can a block share a chunk with the text around it.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    inline_outer,
    lit,
    pmod,
    regexp_replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.rows import (
    DOC_KEY,
    WORD_PATTERN,
    key_columns,
    unwrap_rows,
    text_or_empty,
    wrap_rows,
)
from skyledger.llm.shuffles import intermediate_tables, join_totals, materialize
from skyledger.operators.joins import hint_sort_merge

AVERAGE_LINES = 3
WINDOW_LINES = 2
MIN_LINES = 2

_PLACE = [*DOC_KEY, "start", "end"]
_CHUNKS = "array<struct<start: int, end: int>>"


def _rolling_hash(hashes: Column, last: Column, window: int) -> Column:
    """The cyclic polynomial hash of the ``window`` lines up to number ``last``: each rotated by its age."""

    def term(age: int) -> Column:
        value = coalesce(get(hashes, last - age), lit(0))
        return shiftleft(value, age).bitwiseOR(shiftrightunsigned(value, -age % 64))

    return reduce(Column.bitwiseXOR, map(term, range(window)))


def _select_chunk_boundaries(marks: Column, min_lines: int) -> Column:
    """Turn into ``|`` each proposed border with ``min_lines`` worded lines since the last border, and as many to come.

    ``marks`` has a letter per line: ``w`` if it holds a word, else ``b``, and a capital where a border is proposed.
    A pattern walks them in linear time, whereas ``aggregate`` would copy its array of borders for each new one.
    """
    # Stops just before the worded line that makes a chunk long enough.
    too_short = "[wW]".join(["[bB]*+"] * min_lines)
    return regexp_replace(marks, rf"\G({too_short}[wb]*+)[WB](?={too_short}.)", "$1|")


def split_line_chunks(
    docs: DataFrame,
    average_lines: int = AVERAGE_LINES,
    window_lines: int = WINDOW_LINES,
    min_lines: int = MIN_LINES,
) -> DataFrame:
    """A row per chunk: its place, and its text as ``chunk``.

    Each chunk has at least ``min_lines`` lines that hold a word. A text with fewer has no chunk; of any other text,
    every line lies in exactly one.
    """
    if average_lines < 1 or not 1 <= window_lines <= 64:
        raise ValueError(
            "average_lines must be positive, and window_lines between 1 and 64"
        )
    n_lines = size("lines")

    def mark(number: Column) -> Column:
        proposed = (
            pmod(_rolling_hash(col("hashes"), number, window_lines), average_lines) == 0
        )
        worded = get("lines", number).rlike(WORD_PATTERN)
        return (
            when(proposed, when(worded, "W").otherwise("B"))
            .when(worded, "w")
            .otherwise("b")
        )

    def ends_chunk(end: Column) -> Column:
        return (end == n_lines) | (get("borders", end - 1) == "|")

    def chunk(end: Column, number: Column) -> Column:
        start = coalesce(get("ends", number - 1), lit(0))
        return struct(
            start.alias("start"),
            end.alias("end"),
            F.slice("lines", start + 1, end - start).alias("lines"),
        )

    return (
        docs.select(*key_columns(), split(text_or_empty(), "\n").alias("lines"))
        .withColumn("hashes", transform("lines", lambda line: xxhash64(line)))
        .withColumn(
            "marks",
            array_join(transform(sequence(lit(0), size("hashes") - 1), mark), ""),
        )
        .withColumn(
            "borders", split(_select_chunk_boundaries(col("marks"), min_lines), "")
        )
        .withColumn("ends", F.filter(sequence(lit(1), size("borders")), ends_chunk))
        .select(*DOC_KEY, inline_outer(transform("ends", chunk)))
        .where(
            size(F.filter("lines", lambda line: line.rlike(WORD_PATTERN))) >= min_lines
        )
        .select(*_PLACE, array_join("lines", "\n").alias("chunk"))
    )


def _digest(chunk: Column) -> Column:
    return xxhash64(chunk)


def _remove_chunk_lines(lines: Column, removed: Column) -> Column:
    """The lines before, between and after the ordered chunks ``removed``."""

    def gap(number: Column) -> Column:
        start = coalesce(get(removed, number - 1).end, lit(0))
        return F.slice(
            lines, start + 1, coalesce(get(removed, number).start, size(lines)) - start
        )

    return flatten(transform(sequence(lit(0), size(removed)), gap))


def remove_repeated_chunks(
    docs: DataFrame,
    average_lines: int = AVERAGE_LINES,
    window_lines: int = WINDOW_LINES,
    min_lines: int = MIN_LINES,
) -> DataFrame:
    """Remove every ``line_chunks`` chunk that equals an earlier one, by id and then by line, byte for byte.

    Returns every input row, with ``text`` (the remaining lines) and ``removed_chunks`` (line numbers from 0, the
    end exclusive). A null, empty or one-line text stays as it is. Repeated rows are one document, not copies of
    each other; null and tied ids, other columns and empty tables follow the package's rules.
    """
    chunks = split_line_chunks(docs, average_lines, window_lines, min_lines).withColumn(
        "digest", _digest(col("chunk"))
    )
    with intermediate_tables(docs.sparkSession) as store:
        totals = store(
            chunks.groupBy("digest").agg(count("*").alias("n_rows")).where("n_rows > 1")
        )
        suspects = store(
            join_totals(chunks, totals, ["digest"]).select(*_PLACE, "chunk")
        )
        # Grouping by the text itself is the byte comparison. Whatever is not first in its group is a copy.
        originals = (
            suspects.groupBy("chunk")
            .agg(F.min(struct(*_PLACE)).alias("first"))
            .select("first.*")
        )
        copies = suspects.select(*_PLACE).join(
            hint_sort_merge(originals), _PLACE, "left_anti"
        )
        removed = materialize(
            copies.groupBy(*DOC_KEY).agg(
                sort_array(collect_set(struct("start", "end"))).alias("removed")
            )
        )
    touched = col("removed").isNotNull()
    joined = wrap_rows(docs, *key_columns()).join(
        hint_sort_merge(removed), DOC_KEY, "left"
    )
    remaining = array_join(_remove_chunk_lines(col("lines"), col("removed")), "\n")
    return unwrap_rows(
        joined.withColumn("lines", when(touched, split("row.text", "\n"))),
        text=when(touched, remaining).otherwise(col("row.text")),
        removed_chunks=coalesce("removed", array().cast(_CHUNKS)),
    )
