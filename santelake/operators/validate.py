"""Row validation for loaders: checks, reference flags and first-row-wins.

A loader marks each row with the first rule it breaks (``_reason``), keeps the
rows that break none, and hands the rest to quarantine.  Reference checks are
left joins onto the parent's keys, so they stay distributed whatever the size
of the parent; AQE broadcasts a parent only when its runtime size is under
the session's threshold.  A bulk load finds the unknown ids first, on the ids
alone (``unknown_ids``); there are few, so whole rows are then checked where
they are.  Repeated rows of a feed are found the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

REASON = "_reason"


class Loaded:
    """The rows a loader keeps and the rows it rejects, with reasons.

    A loader either gives both frames directly, or gives its ``checked``
    frame (every input row with ``_reason``, NULL when no check failed) plus
    the rules by which good rows exclude each other.  The second form lets a
    bulk load write the checked rows once and derive the table and its
    quarantine from that copy, instead of computing the checks twice.

    With ``per_id``, an id may stand in several rows: the first by these
    columns stays.  Then the first row by id wins per business key ``keys``,
    among the rows that meet ``where``.  ``identity`` names the columns that
    tell stored rows apart.
    """

    def __init__(self, rows: DataFrame | None = None, rejected: DataFrame | None = None, *,
                 checked: DataFrame | None = None, keys: Sequence[str] = (),
                 where: Column | None = None, columns: Sequence[str] | None = None,
                 finish: Callable[[DataFrame], DataFrame] | None = None,
                 per_id: Sequence[str] = (), identity: Sequence[str] = ("id",)):
        self._rows, self._rejected = rows, rejected
        self.checked, self.keys, self.where = checked, tuple(keys), where
        self.columns = tuple(columns) if columns else None
        self.finish, self.per_id, self.identity = finish, tuple(per_id), tuple(identity)

    def _with_checked(self, checked: DataFrame) -> "Loaded":
        return Loaded(checked=checked, keys=self.keys, where=self.where, columns=self.columns,
                      finish=self.finish, per_id=self.per_id, identity=self.identity)

    def _good(self) -> tuple[DataFrame, DataFrame | None]:
        """Rows that pass every check, one for each id, and the other rows of their ids."""
        good = self.checked.filter(F.col(REASON).isNull()).drop(REASON)
        if not self.per_id:
            return good, None
        first = (good.groupBy("id").agg(F.min_by(F.struct(*good.columns), F.struct(*self.per_id))
                                        .alias("_row")).select("_row.*"))
        repeated = (good.join(first.select("id", *self.per_id), ["id", *self.per_id], "left_anti")
                    .withColumn(REASON, F.lit("duplicate:id")))
        return first, repeated

    def _finished(self, kept: DataFrame) -> DataFrame:
        if self.finish is not None:
            kept = self.finish(kept)
        return kept.select(*(self.columns or kept.columns))

    @property
    def rows(self) -> DataFrame:
        if self._rows is not None:
            return self._rows
        good, _ = self._good()
        return self._finished(keep_first(good, self.keys, where=self.where)[0] if self.keys
                              else good)

    @property
    def rejected(self) -> DataFrame:
        """Rejected rows, each with the first rule it broke."""
        if self._rejected is not None:
            return self._rejected
        return self._all_rejected(lambda good: keep_first(good, self.keys, where=self.where)[1])

    def _all_rejected(self, losers: Callable[[DataFrame], DataFrame]) -> DataFrame:
        out = self.checked.filter(F.col(REASON).isNotNull())
        good, repeated = self._good()
        if repeated is not None:
            out = out.unionByName(repeated)
        return out.unionByName(losers(good)) if self.keys else out

    def staged(self, write: Callable[[DataFrame], DataFrame]) -> "Loaded":
        """The same loader over a written copy of its checked rows."""
        return self if self.checked is None else self._with_checked(write(self.checked))

    def rejected_beside(self, kept: DataFrame) -> DataFrame:
        """Rejected rows given the written kept rows.

        Rows that passed every check but are not among the kept rows lost
        to an earlier row on the key; they are found by an anti join on the
        row id, which no hot key can skew.
        """
        if self.checked is None:
            return self.rejected
        return self._all_rejected(
            lambda good: good.join(kept.select("id"), "id", "left_anti")
            .withColumn(REASON, F.lit("duplicate:" + ",".join(self.keys))))

    def beside(self, stored: DataFrame | None) -> "Loaded":
        """The same loader where ``stored`` rows, of earlier deliveries, come first.

        A row that has the identity or the business key of a stored row is
        rejected, whatever its id; only the others compete with each other.
        """
        if stored is None:
            return self
        columns = self.checked.columns
        free = F.lit(True) if self.where is None else F.coalesce(self.where, F.lit(False))
        checked = self.checked
        for names, of in ((self.identity, F.lit(True)), (self.keys, free)):
            if not names:
                continue
            taken = (stored.filter(of & all_of([F.col(c).isNotNull() for c in names]))
                     .select(*[F.col(c).alias(f"_stored_{c}") for c in names]).distinct()
                     .withColumn("_taken", F.lit(True)))
            same = all_of([F.col(c) == F.col(f"_stored_{c}") for c in names])
            lost = F.when(of & F.col("_taken"), F.lit("stored:" + ",".join(names)))
            checked = (checked.join(taken, same, "left")
                       .withColumn(REASON, F.coalesce(F.col(REASON), lost)).select(*columns))
        return self._with_checked(checked)


def all_of(conditions: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def not_null(*columns: str) -> list[tuple[str, Column]]:
    """One check per required column."""
    return [(f"not_null:{c}", F.col(c).isNotNull()) for c in columns]


@dataclass(frozen=True)
class AllBut:
    """A parent table told by the ids (column ``id``, each once) that are referred to but not in it."""

    unknown: DataFrame


def unknown_ids(references: DataFrame, parent: DataFrame) -> DataFrame:
    """The values of ``references`` (column ``id``), each once, that are no id of ``parent``."""
    return (references.filter(F.col("id").isNotNull()).distinct()
            .join(parent.select("id"), "id", "left_anti"))


def flag_reference(df: DataFrame, column: str, parent: DataFrame | AllBut, flag: str,
                   parent_key: str = "id") -> DataFrame:
    """Add boolean ``flag``: ``column`` is NULL or equals a key of ``parent``.

    ``parent`` must hold each key at most once (model tables and code lists
    do), so the left join never multiplies rows.
    """
    key, hit = f"_{flag}_key", f"_{flag}_hit"
    inverse = isinstance(parent, AllBut)
    keys = ((parent.unknown if inverse else parent)
            .select(F.col(parent_key).alias(key)).withColumn(hit, F.lit(True)))
    joined = df.join(keys, df[column] == keys[key], "left")
    known = F.col(hit).isNull() if inverse else F.col(hit).isNotNull()
    return joined.withColumn(flag, F.col(column).isNull() | known).drop(key, hit)


def mark_failures(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``_reason``: the name of the first failing check, NULL if none fails.

    A check whose condition is NULL counts as failed, so every check must be
    written to be TRUE exactly for acceptable rows.
    """
    reason = F.coalesce(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name))
                          for name, ok in checks], F.lit(None).cast("string"))
    return df.withColumn(REASON, reason)


def split_checked(df: DataFrame, checks: Sequence[tuple[str, Column]]
                  ) -> tuple[DataFrame, DataFrame]:
    """Rows passing every check, and the others with their ``_reason``."""
    marked = mark_failures(df, checks)
    return (marked.filter(F.col(REASON).isNull()).drop(REASON),
            marked.filter(F.col(REASON).isNotNull()))


def keep_first(df: DataFrame, keys: Sequence[str], order: str = "id",
               where: Column | None = None, unique: str = "id"
               ) -> tuple[DataFrame, DataFrame]:
    """First row per key wins; returns (kept, dropped).

    Rows with a NULL key part, or outside ``where`` (a partial unique rule),
    never collide: each forms a group of its own (keyed by ``unique``, a
    column unique per row) and is kept.  ``row_number() = 1`` lets Spark
    place a partial group limit before the shuffle, so a hot key sends at
    most one row per map task to the task that picks its winner.
    """
    keys = list(keys)
    eligible = all_of([F.col(k).isNotNull() for k in keys])
    if where is not None:
        eligible = eligible & F.coalesce(where, F.lit(False))
    columns = df.columns
    group = [F.when(eligible, F.struct(*keys)).alias("_key"),
             F.when(~eligible, F.col(unique)).alias("_alone")]
    window = Window.partitionBy(*group).orderBy(F.col(order).asc_nulls_last(),
                                                F.col(unique).asc_nulls_last())
    ranked = df.withColumn("_rn", F.row_number().over(window))
    kept = ranked.filter(F.col("_rn") == 1).select(*columns)
    dropped = (ranked.filter(F.col("_rn") > 1).select(*columns)
               .withColumn(REASON, F.lit("duplicate:" + ",".join(keys))))
    return kept, dropped


def repeated_ids(df: DataFrame) -> DataFrame:
    """The ids that stand in several rows, each once."""
    return df.groupBy("id").count().filter(F.col("count") > 1).select("id")


def one_per_id(df: DataFrame, id_column: str = "id", repeated: DataFrame | None = None) -> DataFrame:
    """One row per id, for feeds that re-deliver identical rows.

    Given the ``repeated`` ids, only their rows are compared; the others stay where they are.
    """
    if repeated is None:
        return df.dropDuplicates([id_column])
    again = df.join(repeated, id_column, "left_semi").dropDuplicates([id_column])
    return df.join(repeated, id_column, "left_anti").unionByName(again)


def quarantine(rejected: DataFrame, table: str, columns: Sequence[str],
               id_column: str | None = "id") -> DataFrame:
    """Rejected rows in the quarantine layout, the row kept as JSON text.

    ``id_column`` is None for tables without an id (the row is in ``record``).
    """
    row_id = F.col(id_column) if id_column else F.lit(None)
    return rejected.select(
        F.lit(table).alias("table_name"),
        F.col(REASON).alias("reason"),
        row_id.cast("long").alias("row_id"),
        F.to_json(F.struct(*[F.col(c) for c in columns]),
                  {"ignoreNullFields": "false"}).alias("record"),
    )


QUARANTINE_COLUMNS = ("table_name", "reason", "row_id", "record")
