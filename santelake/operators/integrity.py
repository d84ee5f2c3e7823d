"""Bulk integrity checks returning violations as (table_name, rule, column_name, row_id).

Parquet tables enforce no key, check or foreign key, so each rule is a
DataFrame pass over the data.  A check fails only when it is FALSE: a NULL
operand passes, as it does in SQL.  Group-based rules aggregate map-side
first and report members through equi-joins that AQE can split when a key
is hot; nothing collects a group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from santelake.operators.validate import all_of

VIOLATION_COLUMNS = ("table_name", "rule", "column_name", "row_id")


def violations(df: DataFrame, table: str, rule: str | Column, column_name: str | Column,
               row_id: str | Column = "id") -> DataFrame:
    """Rows of ``df`` reported in the violations layout."""
    name = F.lit(column_name) if isinstance(column_name, str) else column_name
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    kind = F.lit(rule) if isinstance(rule, str) else rule
    return df.select(F.lit(table).alias("table_name"), kind.alias("rule"),
                     name.alias("column_name"), rid.cast("long").alias("row_id"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """The rows dealt by ``keys`` over the session's number of shuffle partitions.

    Ids and the few names beside them compress so well that Spark, which goes by
    bytes, would merge many millions of rows into one task.  A stated number of
    partitions is kept.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def distinct_violations(df: DataFrame) -> DataFrame:
    """One row per violation."""
    return dealt_by(df, *VIOLATION_COLUMNS).distinct()


def check_not_null(df: DataFrame, table: str, columns: Sequence[str],
                   row_id: str = "id") -> DataFrame:
    """Missing required values, found in one pass over the table."""
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]),
                       lambda name: name.isNotNull())
    return violations(df.select(F.col(row_id).alias("_rid"),
                                F.explode(missing).alias("_col")),
                      table, "not_null", F.col("_col"), "_rid")


def check_duplicate_ids(df: DataFrame, table: str, id_column: str = "id") -> DataFrame:
    """Each non-NULL id held by two or more rows."""
    repeated = (df.filter(F.col(id_column).isNotNull()).groupBy(id_column).count()
                .filter(F.col("count") > 1))
    return violations(repeated, table, "duplicate_key", id_column, id_column)


def repeated_in_list(df: DataFrame, table: str, column: str, row_id: str = "id") -> DataFrame:
    """Rows whose list column holds one non-NULL value twice; checked inside the row."""
    values = F.filter(F.col(column), lambda v: v.isNotNull())
    hit = df.filter(F.size(F.array_distinct(values)) < F.size(values))
    return violations(hit, table, "duplicate_key", column, row_id)


def colliding_members(df: DataFrame, keys: Sequence[str], member: str) -> DataFrame:
    """Rows whose complete key is shared with another row of a different ``member``.

    A group collides when it holds two distinct members, which is the same
    as ``min(member) < max(member)``; that aggregate combines map-side.  The
    colliding keys are then joined back to report every member of the group.
    """
    keys = list(keys)
    complete = df.filter(all_of([F.col(k).isNotNull() for k in keys])
                         & F.col(member).isNotNull())
    colliding = (complete.groupBy(*keys)
                 .agg(F.min(member).alias("_lo"), F.max(member).alias("_hi"))
                 .filter(F.col("_lo") < F.col("_hi"))
                 .select(*keys))
    return complete.join(colliding, on=keys, how="left_semi")


def check_unique(df: DataFrame, table: str, keys: Sequence[str], rule: str = "unique",
                 row_id: str = "id", member: str | None = None,
                 where: Column | None = None) -> DataFrame:
    """Every row of a key group holding two or more distinct members.

    ``member`` defaults to the row id; ``where`` restricts the rule to the
    rows of a partial unique index.
    """
    rows = df if where is None else df.filter(where)
    hits = colliding_members(rows, keys, member or row_id)
    return violations(hits, table, rule, ",".join(keys), row_id)


def check_references(refs: DataFrame, parent_keys: DataFrame, key: str = "id",
                     parent: str | None = None) -> DataFrame:
    """References with no parent.

    ``refs`` holds (table_name, column_name, row_id, ref) for every
    reference; a NULL ref is never an orphan.  With ``parent`` set, both
    frames carry that column naming the referenced table, so references to
    several parents are checked in a single anti join.
    """
    keys = parent_keys.select(F.col(key).alias("_parent_key"),
                              *([F.col(parent).alias("_parent")] if parent else []))
    condition = F.col("ref") == F.col("_parent_key")
    if parent:
        condition = condition & (F.col(parent) == F.col("_parent"))
    orphans = refs.filter(F.col("ref").isNotNull()).join(keys, condition, "left_anti")
    return orphans.select(F.col("table_name"), F.lit("foreign_key").alias("rule"),
                          "column_name", F.col("row_id").cast("long"))


def check_rule(df: DataFrame, table: str, rule: str, column_name: str, passes: Column,
               row_id: str = "id") -> DataFrame:
    """Rows where ``passes`` is FALSE (a NULL result passes)."""
    return violations(df.filter(~passes), table, rule, column_name, row_id)


def check_period(df: DataFrame, table: str, start: str = "date_debut",
                 end: str = "date_fin") -> DataFrame:
    """Periods that end strictly before they start; an open end passes."""
    return check_rule(df, table, "period", f"{start},{end}", F.col(end) >= F.col(start))


def check_time_slot(df: DataFrame, table: str, start: str, end: str) -> DataFrame:
    """Slots whose end is not strictly after their start."""
    return check_rule(df, table, "time_slot", f"{start},{end}", F.col(end) > F.col(start))


def check_enum(df: DataFrame, table: str, column: str, allowed: Sequence[str],
               row_id: str = "id") -> DataFrame:
    """Non-NULL values outside the allowed set, compared as exact text."""
    return check_rule(df, table, "enum", column, F.col(column).isin(*allowed), row_id)


def check_unique_all(specs: Sequence[dict]) -> DataFrame:
    """Several uniqueness rules answered by one aggregation and one semi join.

    Each spec has ``df``, ``table``, ``keys`` and optionally ``rule``,
    ``row_id``, ``member`` and ``where`` (as for ``check_unique``).  Every
    rule's key becomes the JSON text of its key struct (equal keys give equal
    text), so all rules share one shuffle however many tables they cover.
    """
    frames = []
    for spec in specs:
        keys = list(spec["keys"])
        row_id = spec.get("row_id", "id")
        member = spec.get("member") or row_id
        rows = spec["df"] if spec.get("where") is None else spec["df"].filter(spec["where"])
        # A row without a member is reported too when its key is shared by others;
        # minimum and maximum leave it out of the decision.
        complete = rows.filter(all_of([F.col(k).isNotNull() for k in keys]))
        frames.append(complete.select(
            F.lit(spec["table"]).alias("table_name"), F.lit(spec.get("rule", "unique")).alias("rule"),
            F.lit(",".join(keys)).alias("column_name"),
            F.to_json(F.struct(*keys)).alias("_key"),
            F.col(member).cast("long").alias("_member"), F.col(row_id).cast("long").alias("row_id")))
    keyed = union_all(frames)
    group = ["table_name", "rule", "column_name", "_key"]
    colliding = (keyed.groupBy(*group)
                 .agg(F.min("_member").alias("_lo"), F.max("_member").alias("_hi"))
                 .filter(F.col("_lo") < F.col("_hi")).select(*group))
    return keyed.join(colliding, on=group, how="left_semi").select(*VIOLATION_COLUMNS)


def check_duplicate_ids_all(frames: Sequence[tuple[DataFrame, str]],
                            id_column: str = "id") -> DataFrame:
    """Ids held by two or more rows, for several tables in one aggregation."""
    ids = union_all([df.select(F.lit(table).alias("table_name"),
                               F.col(id_column).cast("long").alias("row_id"))
                     for df, table in frames])
    return (dealt_by(ids.filter(F.col("row_id").isNotNull()), "table_name", "row_id")
            .groupBy("table_name", "row_id").count().filter(F.col("count") > 1)
            .select("table_name", F.lit("duplicate_key").alias("rule"),
                    F.lit(id_column).alias("column_name"), "row_id"))
