"""Exporting results as JSON lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_json(df: DataFrame) -> Column:
    """One JSON object per row with every column as a key; NULLs kept as JSON null.

    Instants keep their microseconds.
    """
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), {
        "ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})


def rows_as_json(df: DataFrame) -> DataFrame:
    """The rows as one ``json`` text column."""
    return df.select(row_json(df).alias("json"))


def export_json_lines(df: DataFrame, folder: str, compression: str = "none") -> str:
    """Write one JSON object per line as text files in a new folder; returns it."""
    rows_as_json(df).write.mode("errorifexists").text(folder, compression=compression)
    return folder
