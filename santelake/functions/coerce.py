"""Strict conversion of text columns to the declared types.

Spark's own casts are lenient: they accept '2024' as a date or a timestamp,
blanks around a number and several words for a boolean.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from santelake.catalog import EXTRACT_SCHEMAS, JSON_COLUMNS
from santelake.functions.json_payload import INVALID, check_payload

_DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?Z\z"

#: The only texts that convert, by type.
_SHAPES = {
    T.LongType: r"\A-?[0-9]+\z",
    T.DateType: _DAY + r"\z",
    T.TimestampType: _DAY + _TIME,
    T.BooleanType: r"\A(?:true|false)\z",
}


def strict_value(text: Column, dtype: T.DataType) -> Column:
    """``text`` as a value of ``dtype``; NULL if it does not convert.

    Numbers are digits with an optional minus sign, dates 'YYYY-MM-DD' from year 1,
    timestamps such a day with 'hh:mm:ss', at most six decimals and 'Z', booleans 'true'
    or 'false'.  Nothing may stand before or after, and the day must exist.
    """
    if isinstance(dtype, T.StringType):
        return text
    good = text.rlike(_SHAPES[type(dtype)])
    if isinstance(dtype, (T.DateType, T.TimestampType)):
        good = good & (text >= "0001")
    return F.when(good, text.try_cast(dtype))


def coerce_types(df: DataFrame, table: str) -> tuple[DataFrame, Column]:
    """Convert a staging frame of text columns to the extract's declared types.

    Returns the converted frame and a boolean column that is TRUE when every
    non-NULL input converted; rows where it is FALSE hold a bad value, the
    column set to NULL, and belong in quarantine.
    """
    fields = [f for f in EXTRACT_SCHEMAS[table].fields if f.name in df.columns]
    values = {f.name: strict_value(F.col(f.name), f.dataType) for f in fields}
    good = reduce(lambda a, b: a & b, [F.col(name).isNull() | value.isNotNull()
                                       for name, value in values.items()], F.lit(True))
    return (df.select(*[value.alias(name) for name, value in values.items()],
                      good.alias("_converted")), F.col("_converted"))


def bad_values(staged: DataFrame, table_column: str) -> DataFrame:
    """Add ``_bad``: the (column_name, value) pairs of each line that do not convert.

    ``staged`` holds lines of several extracts as text, each named in
    ``table_column``; a column counts only in lines of the extracts that have it.
    JSON columns must hold one valid document.
    """
    checks = []
    for name in staged.columns:
        holders = {table: schema[name].dataType for table, schema in EXTRACT_SCHEMAS.items()
                   if name in schema.names}
        for dtype in set(holders.values()):
            value = (F.when(check_payload(F.col(name))["status"].eqNullSafe(INVALID), F.lit(None))
                     .otherwise(F.col(name)) if name in JSON_COLUMNS
                     else strict_value(F.col(name), dtype))
            if isinstance(dtype, T.StringType) and name not in JSON_COLUMNS:
                continue
            own = F.col(table_column).isin([t for t, kind in holders.items() if kind == dtype])
            checks.append(F.when(own & F.col(name).isNotNull() & value.isNull(), F.struct(
                F.lit(name).alias("column_name"), F.col(name).alias("value"))))
    return staged.withColumn("_bad", F.array_compact(F.array(*checks)))
