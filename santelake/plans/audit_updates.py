"""Bringing a stored integrity audit up to date after a delivery, without a second full audit.

New rows can only add violations, but for one case: an orphan reference is
resolved when its parent arrives.  So the stored violations stand, except the
orphans whose parent table grew.  Audited again are the new rows and those
stored rows that share an id or a unique key with them or had such an orphan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from santelake.catalog import CODE_REFS, ID_REFS, RECIPIENTS, UNIQUE_KEYS
from santelake.operators.integrity import VIOLATION_COLUMNS, dealt_by, distinct_violations, union_all
from santelake.plans.audits import integrity_audit, recipient_elements
from santelake.sources.store import TableStore

VIOLATIONS = "violations"

# Keys whose sharing can break a rule; the open periods among the shared ones are found by the audit.
SHARED_KEYS = (*UNIQUE_KEYS, ("etablissement", ("ej_siret",)),
               ("situation_exercice", ("professionnel_id", "structure_id")))


def audit_delivery(store: TableStore, stored: Mapping[str, DataFrame], new: Mapping[str, DataFrame],
                   batch_id: str) -> DataFrame:
    """Update the violations table of ``store`` for ``new`` rows beside the ``stored`` extracts.

    Returns every violation from before or after, with ``change``: new, remaining or resolved.
    """
    before = store.read(VIOLATIONS)
    store.replace_table(VIOLATIONS, updated_violations(before, stored, new), batch_id)
    return violation_changes(before, store.read(VIOLATIONS))


def violation_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each violation once, with what became of it; null row ids count as equal."""
    both = before.withColumn("_after", F.lit(False)).unionByName(after.withColumn("_after", F.lit(True)))
    change = (F.when(~F.max("_after"), "resolved").when(F.min("_after"), "new").otherwise("remaining"))
    return dealt_by(both, *VIOLATION_COLUMNS).groupBy(*VIOLATION_COLUMNS).agg(change.alias("change"))


def updated_violations(before: DataFrame, stored: Mapping[str, DataFrame],
                       new: Mapping[str, DataFrame]) -> DataFrame:
    """The violations of all extracts, given those ``before`` the ``new`` rows came."""
    grown = [(RECIPIENTS if ref.shape == "recipient" else ref.table, ref.column)
             for ref in ID_REFS if ref.parent in new]
    if "nomenclature" in new:
        grown += [("nomenclature", "code"), *[(table, column) for table, column, _ in CODE_REFS]]
    may_resolve = ((F.col("rule") == "foreign_key")
                   & F.concat_ws("/", "table_name", "column_name").isin([f"{t}/{c}" for t, c in grown]))
    orphans = before.filter(may_resolve)
    whole = {name: rows.unionByName(new[name]) if name in new else rows for name, rows in stored.items()}
    part = {name: _rows_to_audit(name, rows, new.get(name), orphans) for name, rows in stored.items()}
    if "nomenclature" in new:
        part["nomenclature"] = whole["nomenclature"]
    return distinct_violations(before.filter(~may_resolve).unionByName(integrity_audit(part, whole)))


def _rows_to_audit(name: str, stored: DataFrame, new: DataFrame | None, orphans: DataFrame) -> DataFrame:
    """The new rows of an extract and the stored rows whose violations they can change."""
    if name == "nomenclature":  # its rows have no id, and change only with the list itself
        return stored.filter(F.lit(False))
    ids = [orphans.filter(F.col("table_name") == name).select("row_id")]
    if name == "msg_message":
        recipients = orphans.filter(F.col("table_name") == RECIPIENTS).select("row_id")
        if new is not None:
            recipients = recipients.union(recipient_elements(new).select("id"))
        ids.append(_having(recipient_elements(stored), recipients).select("message_id"))
    if new is not None:
        ids.append(new.select("id"))
        ids += [stored.join(new.select(*keys).distinct(), list(keys), "left_semi").select("id")
                for table, keys in SHARED_KEYS if table == name]
    rows = _having(stored, union_all([df.toDF("row_id") for df in ids]))
    return rows if new is None else rows.unionByName(new)


def _having(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose id is among ``ids`` (column row_id), a null id included."""
    return df.join(ids.distinct(), F.col("id").eqNullSafe(F.col("row_id")), "left_semi")
