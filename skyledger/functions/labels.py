"""Expressions over city labels."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import concat, pandas_udf, regexp_replace, trim

from skyledger.functions.dates import format_iso_date


def snapshot_key(city: Column, date_col: Column) -> Column:
    """Concatenate the city and ISO date without a separator. The key is null if either input is null."""
    return concat(city, format_iso_date(date_col))


def normalize_label(label: Column) -> Column:
    """Normalize a label's Unicode form, case and whitespace, preserving accents."""

    # Spark has no Unicode normalization, and its ``lower`` can depend on the JVM locale.
    @pandas_udf("string")
    def normalize_and_lowercase(labels: pd.Series) -> pd.Series:
        return labels.str.normalize("NFKC").str.lower()

    return trim(regexp_replace(normalize_and_lowercase(label), r"\s+", " "))
