"""Text helpers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, pandas_udf, replace, trim, when


def is_non_empty(text: Column) -> Column:
    """Return whether a string is neither null nor empty. Whitespace counts as content; the result is never null."""
    return text.isNotNull() & (text != "")


def flag_text(flag: Column) -> Column:
    """Convert a boolean to ``Y`` or ``N``, preserving nulls."""
    return when(flag, "Y").when(~flag, "N")


def csv_field(text: Column) -> Column:
    """Format a CSV field, quoting it only if it contains a comma, quote or line break. Null becomes an empty field."""
    quote = lit('"')
    quoted = concat(quote, replace(text, quote, lit('""')), quote)
    return when(text.rlike('[,"\r\n]'), quoted).otherwise(coalesce(text, lit("")))


def spelling_key(text: Column) -> Column:
    """Trim, NFC-normalize and lowercase a string so that spelling variants compare equal.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF: apply it to distinct labels, not to trips.
    """

    @pandas_udf("string")
    def normalize_labels(labels: pd.Series) -> pd.Series:
        return labels.str.normalize("NFC").str.lower()

    return normalize_labels(trim(text))
