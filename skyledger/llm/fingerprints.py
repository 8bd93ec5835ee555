"""A homomorphic hash of the multiset of a text's paragraphs, with built-in functions only.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of those vectors, lane by lane, modulo
2**32 (Bellare and Micciancio, 1997). The order of paragraphs does not matter, their multiplicity does, and a
paragraph can be added or taken out without the rest of the text.

A paragraph's lanes are small and centred on zero, so a sum wraps only after millions of paragraphs. Until then
it is also a random projection of the paragraph counts, from which ``likeness`` estimates overlap. This guards
against accidental collisions; it is not meant to withstand an attacker.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    conv,
    flatten,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    shiftright,
    split,
    substring,
    transform,
    when,
    zip_with,
)

from skyledger.llm.rows import WORD_PATTERN, text_or_empty

# One lane for each byte of a SHA-512 digest.
LANES = 64

_MODULUS = 2**32
_HEX_DIGITS = 8


def _wrap_to_int32(lane: Column) -> Column:
    """A long modulo 2**32, as a signed integer."""
    return ((lane + _MODULUS // 2).bitwiseAND(_MODULUS - 1) - _MODULUS // 2).cast("int")


def _hex_to_uint32_array(digits: Column) -> Column:
    """Hexadecimal text as an array of unsigned 32-bit numbers."""
    groups = regexp_extract_all(digits, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(groups, lambda group: conv(group, 16, 10).cast("long"))


def _paragraph_vector(paragraph: Column) -> Column:
    """A paragraph's lanes. They are odd, from -255 to 255, so only 2**32 copies of it add up to nothing."""

    def lanes(number: Column) -> Column:
        return array(
            *(
                shiftright(number, bits).bitwiseAND(255) * 2 - 255
                for bits in (24, 16, 8, 0)
            )
        )

    return flatten(transform(_hex_to_uint32_array(sha2(paragraph, 512)), lanes))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text's paragraphs, which are its lines that hold a word, as ``LANES`` integers."""
    paragraphs = F.filter(
        split(coalesce(text, lit("")), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return aggregate(
        paragraphs,
        array_repeat(lit(0).cast("long"), LANES),
        lambda total, paragraph: zip_with(
            total, _paragraph_vector(paragraph), lambda a, b: a + b
        ),
        lambda total: transform(total, _wrap_to_int32),
    )


def combine_fingerprints(first: Column, second: Column, times: int = 1) -> Column:
    """The fingerprint of the paragraphs behind ``first`` plus ``times`` those behind ``second``."""
    return zip_with(
        first, second, lambda a, b: _wrap_to_int32(a + b.cast("long") * times)
    )


def insert_paragraphs(current: Column, text: Column) -> Column:
    """Update a fingerprint for the paragraphs of ``text`` being added."""
    return combine_fingerprints(current, fingerprint(text))


def delete_paragraphs(current: Column, text: Column) -> Column:
    """Update a fingerprint for the paragraphs of ``text`` being taken out."""
    return combine_fingerprints(current, fingerprint(text), -1)


def tanimoto_similarity(first: Column, second: Column) -> Column:
    """From 0 to 1, and 1 only for equal fingerprints: their Tanimoto coefficient.

    Where no paragraph repeats, it estimates the Jaccard similarity of the paragraphs to within about 0.07.
    """

    def total(term) -> Column:
        terms = zip_with(
            first, second, lambda a, b: term(a.cast("double"), b.cast("double"))
        )
        return aggregate(terms, lit(0.0), lambda a, b: a + b)

    shared = greatest(total(lambda a, b: a * b), lit(0.0))
    either = total(lambda a, b: a * a + b * b - a * b)
    return when(first == second, 1.0).otherwise(shared / either)


def to_hex(lanes: Column) -> Column:
    """A fingerprint as lower-case text, for storing and grouping."""
    digits = transform(
        lanes,
        lambda lane: substring(F.hex(lane + 2 * _MODULUS), -_HEX_DIGITS, _HEX_DIGITS),
    )
    return lower(array_join(digits, ""))


def from_hex(digits: Column) -> Column:
    """Undo ``to_hex``."""
    return transform(_hex_to_uint32_array(digits), _wrap_to_int32)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add each row's ``fingerprint``, without a shuffle.

    A null, empty or blank text gets all zeros. Ids play no part, so null, tied and repeated ones need no rule;
    other columns and empty tables follow the package's rules.
    """
    return docs.withColumn("fingerprint", fingerprint(text_or_empty()))
