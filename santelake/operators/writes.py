"""Write semantics of the model as pure DataFrame functions.

Parquet tables have no defaults, no identity columns and no upsert, so
these return new DataFrames that a caller writes as a new table version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from santelake.catalog import DEFAULTS
from santelake.functions.time import utc_instant
from santelake.operators.validate import all_of, keep_first


def apply_defaults(df: DataFrame, table: str, now: str,
                   schema: T.StructType | None = None) -> DataFrame:
    """Add the columns a writer omitted, with the model's defaults.

    Only absent columns are filled: ``created_at`` gets ``now`` (bound once
    for the batch), a read flag gets false, and any other column of
    ``schema`` gets NULL.  A column present with NULL values is left as is.
    """
    defaults = DEFAULTS.get(table, {})
    added = {}
    for column, value in defaults.items():
        if column not in df.columns:
            added[column] = utc_instant(now) if value == "now" else F.lit(value)
    if schema is not None:
        for field in schema.fields:
            if field.name not in df.columns and field.name not in added:
                added[field.name] = F.lit(None).cast(field.dataType)
    out = df.withColumns(added) if added else df
    return out.select(*[f.name for f in schema.fields]) if schema is not None else out


def insert_ignore(stored: DataFrame, rows: DataFrame, keys: Sequence[str],
                  order: str = "id") -> DataFrame:
    """Rows to append: those colliding with no stored row and no earlier new row.

    A key with a NULL part never collides, so such rows always append, as
    rows of a table without a business key do.  Collisions with stored rows
    are found by an anti join on the key; among the new rows the first by
    ``order`` wins.
    """
    keys = list(keys)
    complete = all_of([F.col(k).isNotNull() for k in keys])
    stored_keys = stored.filter(complete).select(*keys).distinct()
    fresh = rows.join(stored_keys, on=keys, how="left_anti").select(*rows.columns)
    free = rows.filter(~complete)
    kept, _ = keep_first(fresh.filter(complete), keys, order)
    return kept.unionByName(free)
