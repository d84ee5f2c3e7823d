"""Keyed lookups: a whole cohort of keys answered by one semi join.

Keys are DataFrames, never driver-side lists, so a cohort can be as large
as the table it is drawn from.  The planner broadcasts the key side only
when its measured size is under the session's threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from santelake.operators.validate import all_of


def by_keys(df: DataFrame, column: str, keys: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``df`` whose ``column`` equals one of ``keys[key]``; NULL never matches."""
    cohort = keys.select(F.col(key).alias("_lookup_key"))
    return df.join(cohort, F.col(column) == F.col("_lookup_key"), "left_semi")


def in_range(column: str, lo: Column, hi: Column) -> Column:
    """``lo <= column < hi``: start included, end excluded."""
    return (F.col(column) >= lo) & (F.col(column) < hi)


def filter_equal(df: DataFrame, **values) -> DataFrame:
    """Conjunction of exact equality predicates; NULL never matches."""
    return df.filter(all_of([F.col(c) == F.lit(v) for c, v in values.items()]))


def in_value_set(df: DataFrame, column: str, value_set: DataFrame, code: str = "code"
                 ) -> DataFrame:
    """Rows whose code is listed in a value set (exact text)."""
    return by_keys(df, column, value_set, code)


def row_count(df: DataFrame) -> DataFrame:
    """The size of a result as a one-row frame."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def resolve_keys(rows: DataFrame, parent: DataFrame, on: dict[str, str], id_as: str,
                 parent_id: str = "id") -> DataFrame:
    """Swap a business key for the parent's id.

    ``on`` maps row columns to parent columns.  No match drops the row; n
    matching parent rows give n rows.
    """
    renamed = parent.select(*[F.col(p).alias(f"_k_{r}") for r, p in on.items()],
                            F.col(parent_id).alias(id_as))
    condition = all_of([F.col(r) == F.col(f"_k_{r}") for r in on])
    return rows.join(renamed, condition, "inner").drop(*[f"_k_{r}" for r in on])
