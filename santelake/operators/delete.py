"""Delete propagation through the model's foreign keys.

Starting from a cohort of parent rows, each ``cascade`` edge removes the
child rows that reference a removed row, transitively, and each
``set_null`` edge keeps the child rows but clears the reference.  Every step
is an equi-join of a child table onto the removed keys of its parent, so
the work is distributed and no key list passes through the driver.  The
report names, for every affected row, the cohort row that caused it.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from santelake.catalog import EDGES, Edge, row_id_column, row_key

REPORT_COLUMNS = ("table_name", "row_id", "parent_id", "action")


def _hits(child: DataFrame, table: str, edge: Edge, removed: DataFrame) -> DataFrame:
    """Child rows referencing a removed parent row, with the cohort id and match."""
    dead = removed.select(F.col("row_id").alias("_dead"), F.col("parent_id").alias("_root"))
    return (child.join(dead, child[edge.column] == dead["_dead"], "inner")
            .select(F.lit(table).alias("table_name"),
                    F.col(row_id_column(table)).cast("long").alias("row_id"),
                    F.col("_root").alias("parent_id"),
                    F.lit("delete" if edge.action == "cascade" else "set_null").alias("action"),
                    _participant(table)))


def _participant(table: str) -> Column:
    """The second key column of a bridge row; NULL for other tables, whose id tells rows apart."""
    key = row_key(table)
    return (F.col(key[1]) if len(key) > 1 else F.lit(None)).cast("long").alias("participant_id")


def propagate(frames: Mapping[str, DataFrame], table: str, cohort: DataFrame,
              edges: Sequence[Edge] = EDGES) -> DataFrame:
    """All rows affected by deleting the rows of ``table`` whose id is in ``cohort``.

    Returns (table_name, row_id, parent_id, action, participant_id); a bridge
    row is told by its row_id and participant_id.
    """
    ids = cohort.select(F.col("id").alias("_cohort"))
    roots = (frames[table].join(ids, frames[table]["id"] == ids["_cohort"], "left_semi")
             .select(F.lit(table).alias("table_name"), F.col("id").cast("long").alias("row_id"),
                     F.col("id").cast("long").alias("parent_id"), F.lit("delete").alias("action"),
                     _participant(table)))
    parts = [roots]
    frontier = [(table, roots)]
    while frontier:
        parent, removed = frontier.pop()
        for edge in edges:
            if edge.parent != parent or edge.child not in frames:
                continue
            hits = _hits(frames[edge.child], edge.child, edge, removed)
            parts.append(hits)
            if edge.action == "cascade":
                frontier.append((edge.child, hits))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def report(affected: DataFrame) -> DataFrame:
    """The public report: one row per (table_name, row_id, parent_id, action)."""
    return affected.select(*REPORT_COLUMNS).distinct()


def apply_deletes(frames: Mapping[str, DataFrame], touched: Collection[str],
                  removed: Mapping[str, DataFrame], edges: Sequence[Edge] = EDGES
                  ) -> dict[str, DataFrame]:
    """New versions of the ``touched`` tables, given the ``removed`` rows of each table that loses any.

    Removed rows are dropped by an anti join on their key; ``set_null``
    columns are cleared where they reference a removed parent row.  A table's
    rows are moved only for joins with many removed rows.
    """
    out = {}
    for table in sorted(touched):
        df = frames[table]
        columns = df.columns
        gone = removed.get(table)
        key = row_key(table)
        if gone is None:
            pass
        elif len(key) == 1:
            dead = gone.select(F.col("row_id").alias("_gone")).distinct()
            df = df.join(dead, df[key[0]] == dead["_gone"], "left_anti")
        else:
            dead = gone.select(F.col("row_id").alias("_a"), F.col("participant_id").alias("_b"))
            dead = dead.distinct()
            df = df.join(dead, (df[key[0]] == dead["_a"]) & (df[key[1]] == dead["_b"]),
                         "left_anti")
        for edge in edges:
            if edge.child != table or edge.action != "set_null" or edge.parent not in removed:
                continue
            dead_parents = removed[edge.parent].select(F.col("row_id").alias("_dead")).distinct()
            flagged = df.join(dead_parents, df[edge.column] == dead_parents["_dead"], "left")
            cleared = {c: F.when(F.col("_dead").isNull(), F.col(c))
                       for c in edge.cleared if c in columns}
            df = flagged.withColumns(cleared).select(*columns)
        out[table] = df.select(*columns)
    return out
