"""Helpers for safely reading document columns with arbitrary names and contents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(text: str | Column = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def get_all_columns(df: DataFrame) -> list[Column]:
    """Return all columns of ``df``, quoting their names to escape special characters."""
    return [F.col("`{}`".format(name.replace("`", "``"))) for name in df.columns]
