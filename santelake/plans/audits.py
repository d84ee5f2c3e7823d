"""Audits of the raw extracts against every declared rule of the model.

Each audit returns violations as (table_name, rule, column_name, row_id),
one row per distinct quadruple.  The rules come from the catalog, so there
is no per-table validation code.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from santelake.catalog import (ALERT_TYPES, CODE_REFS, EXTRACT_SCHEMAS, ID_REFS, NULLABLE,
                               RECIPIENT_REQUIRED, RECIPIENT_ROLES, RECIPIENTS, SENDER_ROLES,
                               UNIQUE_KEYS,
                               VALUE_SET, VALUE_SET_OF)
from santelake.functions.json_payload import INVALID, REPEATED, check_payload
from santelake.operators import integrity as I

AUDITED = tuple(t for t in EXTRACT_SCHEMAS if t != "nomenclature")


def _once(violations: DataFrame, dedupe: bool) -> DataFrame:
    """One row per distinct violation, unless a caller deduplicates a larger union."""
    return violations.distinct() if dedupe else violations


def recipient_elements(feed: DataFrame) -> DataFrame:
    """One row per recipient element of the message feed, with its message id."""
    return (feed.select(F.col("id").alias("message_id"),
                        F.explode("destinataires").alias("e"))
            .select("message_id", F.col("e.id").alias("id"), F.col("e.role").alias("role"),
                    F.col("e.pro_id").alias("pro_id"),
                    F.col("e.patient_id").alias("patient_id"), F.col("e.lu").alias("lu")))


def audit_not_null(db: Mapping[str, DataFrame], dedupe: bool = True) -> DataFrame:
    frames = []
    for table in AUDITED:
        required = [f.name for f in EXTRACT_SCHEMAS[table].fields
                    if f.name not in NULLABLE[table]]
        frames.append(I.check_not_null(db[table], table, required))
    frames.append(I.check_not_null(recipient_elements(db["msg_message"]), RECIPIENTS,
                                   RECIPIENT_REQUIRED))
    return _once(I.union_all(frames), dedupe)


def audit_primary_keys(db: Mapping[str, DataFrame], dedupe: bool = True) -> DataFrame:
    tables = [(db[t], t) for t in AUDITED]
    tables.append((recipient_elements(db["msg_message"]), RECIPIENTS))
    frames = [I.check_duplicate_ids_all(tables),
              I.repeated_in_list(db["rendez_vous"], "rendez_vous", "patient_ids"),
              I.repeated_in_list(db["rendez_vous"], "rendez_vous", "professionnel_ids")]
    return _once(I.union_all(frames), dedupe)


def _unique_specs(db: Mapping[str, DataFrame]) -> list[dict]:
    specs = [{"df": db[t], "table": t, "keys": keys} for t, keys in UNIQUE_KEYS]
    # A SIRET identifies one legal entity: it collides when carried by two entity ids.
    specs.append({"df": db["etablissement"], "table": "etablissement", "keys": ["ej_siret"],
                  "member": "entite_juridique_id"})
    return specs


def _partial_unique_specs(db: Mapping[str, DataFrame]) -> list[dict]:
    elements = recipient_elements(db["msg_message"])
    return [
        {"df": db["situation_exercice"], "table": "situation_exercice",
         "keys": ["professionnel_id", "structure_id"], "rule": "unique_open_period",
         "where": F.col("date_fin").isNull()},
        {"df": elements, "table": RECIPIENTS, "keys": ["message_id", "pro_id"],
         "rule": "unique_recipient"},
        {"df": elements, "table": RECIPIENTS, "keys": ["message_id", "patient_id"],
         "rule": "unique_recipient"},
    ]


def audit_unique_keys(db: Mapping[str, DataFrame], dedupe: bool = True) -> DataFrame:
    return _once(I.check_unique_all(_unique_specs(db)), dedupe)


def audit_partial_unique(db: Mapping[str, DataFrame], dedupe: bool = True) -> DataFrame:
    return _once(I.check_unique_all(_partial_unique_specs(db)), dedupe)


def references_to(db: Mapping[str, DataFrame], parent: str) -> DataFrame | None:
    """(table_name, column_name, row_id, ref) of every reference to ``parent`` in the extracts of ``db``.

    None if no extract of ``db`` can refer to it.
    """
    frames = []
    for ref in ID_REFS:
        if ref.parent != parent or ref.table not in db:
            continue
        if ref.shape == "column":
            frame = db[ref.table].select(F.lit(ref.table).alias("table_name"),
                                         F.lit(ref.column).alias("column_name"),
                                         F.col("id").alias("row_id"),
                                         F.col(ref.column).alias("ref"))
        elif ref.shape == "array":
            frame = db[ref.table].select(F.lit(ref.table).alias("table_name"),
                                         F.lit(ref.column).alias("column_name"),
                                         F.col("id").alias("row_id"),
                                         F.explode(ref.column).alias("ref"))
        else:
            frame = recipient_elements(db[ref.table]).select(
                F.lit(RECIPIENTS).alias("table_name"), F.lit(ref.column).alias("column_name"),
                F.col("id").alias("row_id"), F.col(ref.column).alias("ref"))
        frames.append(frame)
    return I.union_all(frames) if frames else None


def audit_foreign_keys(db: Mapping[str, DataFrame], dedupe: bool = True,
                       referenced: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Orphan references, all code references in one anti join and all ids in another.

    The codes and ids that may be named are those in ``referenced``, by default ``db`` itself.
    """
    referenced = referenced or db
    codes = referenced["nomenclature"].select(F.col("liste").alias("parent"),
                                      F.col("code").alias("id"))
    code_refs = I.union_all([
        db[table].select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                         F.col("id").alias("row_id"), F.lit(liste).alias("parent"),
                         F.col(column).alias("ref"))
        for table, column, liste in CODE_REFS] + [
        # The value set may only name codes of its own list; its rows have no id.
        db["nomenclature"].filter(F.col("liste") == VALUE_SET).select(
            F.lit("nomenclature").alias("table_name"), F.lit("code").alias("column_name"),
            F.lit(None).cast("long").alias("row_id"), F.lit(VALUE_SET_OF).alias("parent"),
            F.col("code").alias("ref"))])
    parents = sorted({r.parent for r in ID_REFS})
    id_refs = I.union_all([references_to(db, parent).withColumn("parent", F.lit(parent))
                           for parent in parents])
    ids = I.union_all([referenced[parent].select(F.lit(parent).alias("parent"), "id")
                       for parent in parents])
    return _once(I.union_all([I.check_references(code_refs, codes, parent="parent"),
                              I.check_references(id_refs, ids, parent="parent")]), dedupe)


def audit_periods(db: Mapping[str, DataFrame], dedupe: bool = True) -> DataFrame:
    return _once(I.union_all([I.check_period(db["situation_exercice"], "situation_exercice"),
                        I.check_period(db["cercle_de_soin"], "cercle_de_soin")]), dedupe)


def audit_time_slots(db: Mapping[str, DataFrame], dedupe: bool = True) -> DataFrame:
    return _once(I.check_time_slot(db["rendez_vous"], "rendez_vous", "date_heure_debut",
                             "date_heure_fin"), dedupe)


def audit_enums(db: Mapping[str, DataFrame], dedupe: bool = True) -> DataFrame:
    return _once(I.union_all([
        I.check_enum(db["msg_message"], "msg_message", "sender_role", SENDER_ROLES),
        I.check_enum(recipient_elements(db["msg_message"]), RECIPIENTS, "role",
                     RECIPIENT_ROLES),
        I.check_enum(db["alerte"], "alerte", "type_code", ALERT_TYPES),
    ]), dedupe)


def audit_one_target(db: Mapping[str, DataFrame], dedupe: bool = True) -> DataFrame:
    elements = recipient_elements(db["msg_message"]).filter(F.col("role").isNotNull())
    pro = ((F.col("role") == "professionnel") & F.col("pro_id").isNotNull()
           & F.col("patient_id").isNull())
    pat = ((F.col("role") == "patient") & F.col("patient_id").isNotNull()
           & F.col("pro_id").isNull())
    return _once(I.check_rule(elements, RECIPIENTS, "one_target", "role,pro_id,patient_id",
                        pro | pat), dedupe)


def validate_alert_payloads(db: Mapping[str, DataFrame], dedupe: bool = True) -> DataFrame:
    checked = (db["alerte"].filter(F.col("payload_json").isNotNull())
               .select("id", check_payload(F.col("payload_json")).alias("p"))
               .filter(F.col("p.status").isin(INVALID, REPEATED)))
    return _once(I.violations(checked, "alerte", F.col("p.status"), "payload_json"), dedupe)


AUDITS = (audit_not_null, audit_primary_keys, audit_unique_keys, audit_partial_unique,
          audit_foreign_keys, audit_periods, audit_time_slots, audit_enums, audit_one_target,
          validate_alert_payloads)


def integrity_audit(db: Mapping[str, DataFrame],
                    referenced: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """All audits in one violations table, one row per distinct quadruple.

    References may name the rows of ``referenced``, by default those of ``db``.

    The audits' rows are deduplicated once, together, not audit by audit, and
    all key rules share one aggregation.
    """
    keys = I.check_unique_all(_unique_specs(db) + _partial_unique_specs(db))
    orphans = audit_foreign_keys(db, False, referenced)
    others = [audit(db, dedupe=False) for audit in AUDITS
              if audit not in (audit_unique_keys, audit_partial_unique, audit_foreign_keys)]
    return I.distinct_violations(I.union_all([keys, orphans, *others]))
