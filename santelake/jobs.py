"""Runnable jobs: each reads the extracts under ``root`` and returns one result.

Every function here has the signature ``(spark, root) -> DataFrame`` so a
scheduler or notebook can run any job by name over a folder of extracts.
Jobs that write take a fresh folder under the session's shared checkpoint
folder and return what they read back.
"""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from santelake.catalog import CODE_LISTS, MODEL_TABLES, VALUE_SET
from santelake.functions.json_payload import json_object
from santelake.functions.time import schedule_slot as slot
from santelake.functions.time import utc_instant
from santelake.operators import ids as IDS
from santelake.operators.integrity import union_all
from santelake.operators.lookup import resolve_keys
from santelake.operators.validate import Loaded, quarantine
from santelake.plans import analytics as AN
from santelake.plans import audits as A
from santelake.plans import bulk_load as BL
from santelake.plans import deletes as D
from santelake.plans import lookups as LK
from santelake.plans import merging as MG
from santelake.plans import preparation as PR
from santelake.plans import records as RC
from santelake.plans import repair as RP
from santelake.plans import research as RS
from santelake.plans import sql_access as SQ
from santelake.plans import staging as SG
from santelake.plans import views as V
from santelake.plans.model import ModelChain
from santelake.session import fresh_work_dir
from santelake.sources.export import export_json_lines
from santelake.sources.extracts import extract_path, read_extracts
from santelake.sources.store import TableStore
from santelake.streaming import feeds as ST

# --- views -----------------------------------------------------------------


def _views(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return V.all_views(read_extracts(spark, root))


def _named_view(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The view, also registered as a temporary view for SQL."""
    view = _views(spark, root)[name]
    view.createOrReplaceTempView(name)
    return view


def v_professionnel(spark: SparkSession, root: str) -> DataFrame:
    return _named_view(spark, root, "v_professionnel")


def v_situation_exercice(spark: SparkSession, root: str) -> DataFrame:
    return _named_view(spark, root, "v_situation_exercice")


def v_rendez_vous(spark: SparkSession, root: str) -> DataFrame:
    return _named_view(spark, root, "v_rendez_vous")


def v_document(spark: SparkSession, root: str) -> DataFrame:
    return _named_view(spark, root, "v_document")


def v_analyse_resultat(spark: SparkSession, root: str) -> DataFrame:
    return _named_view(spark, root, "v_analyse_resultat")


# --- loaders ---------------------------------------------------------------


def _chain(spark: SparkSession, root: str) -> ModelChain:
    return ModelChain(read_extracts(spark, root))


def _stored(spark: SparkSession, name: str, loaded: Loaded, id_column: str | None = "id",
            parts: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None) -> DataFrame:
    """Commit a loader's rows and its quarantine to a new store; returns the stored rows.

    With ``parts``, the rows are also committed as the tables it derives from them.
    """
    store = TableStore(spark, fresh_work_dir(spark, f"load_{name}"))
    staged = loaded.staged(lambda df: store.write_read(f"_checked_{name}", df)[1])
    path, rows = store.write_read(name, staged.rows)
    rejected = staged.rejected_beside(rows)
    record = [c for c in rejected.columns if not c.startswith("_")]
    paths = {part: store.write(part, derive(rows)) for part, derive in (parts or {}).items()}
    store.commit(name, {**(paths or {name: path}), "_quarantine": store.write(
        "_quarantine", quarantine(rejected, name, record, id_column))})
    return rows


def load_code_lists(spark: SparkSession, root: str) -> DataFrame:
    lists = {liste: (lambda df, liste=liste: df.filter(F.col("liste") == liste).select("code", "libelle"))
             for liste in CODE_LISTS}
    lists[VALUE_SET] = lambda df: df.filter(F.col("liste") == VALUE_SET).select("code")
    return _stored(spark, "nomenclature", _chain(spark, root).codes, None, lists)


def load_legal_entities(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, "entite_juridique", _chain(spark, root).entities)


def load_facilities(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, "structure", _chain(spark, root).facilities)


def load_practitioners(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, "professionnel", _chain(spark, root).practitioners)


def load_patients(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, "patient", _chain(spark, root).patients)


def load_practice_periods(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, "situation_exercice", _chain(spark, root).periods)


def load_care_teams(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, "cercle_de_soin", _chain(spark, root).care_teams)


def load_appointments(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, "rendez_vous", _chain(spark, root).appointments)


def load_appointment_participants(spark: SparkSession, root: str) -> DataFrame:
    def part(kind: str) -> Callable[[DataFrame], DataFrame]:
        return lambda df: df.filter(F.col("kind") == kind).select(
            "rdv_id", F.col("participant_id").alias(f"{kind}_id"))

    return _stored(spark, "participants", _chain(spark, root).participants, "rdv_id",
                   {f"rdv_{kind}": part(kind) for kind in ("patient", "professionnel")})


def load_documents(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, "document", _chain(spark, root).documents)


def load_messages(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, "message", _chain(spark, root).messages)


def load_threads(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).threads.rows


def load_recipients(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, "message_destinataire", _chain(spark, root).recipients)


def load_lab_results(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, "analyse_resultat", _chain(spark, root).lab_results)


def load_alerts(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, "alerte", _chain(spark, root).alerts)


# --- audits ----------------------------------------------------------------


def _db(spark: SparkSession, root: str):
    return read_extracts(spark, root)


def audit_not_null(spark: SparkSession, root: str) -> DataFrame:
    return A.audit_not_null(_db(spark, root))


def audit_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return A.audit_primary_keys(_db(spark, root))


def audit_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    return A.audit_unique_keys(_db(spark, root))


def audit_partial_unique(spark: SparkSession, root: str) -> DataFrame:
    return A.audit_partial_unique(_db(spark, root))


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return A.audit_foreign_keys(_db(spark, root))


def audit_periods(spark: SparkSession, root: str) -> DataFrame:
    return A.audit_periods(_db(spark, root))


def audit_time_slots(spark: SparkSession, root: str) -> DataFrame:
    return A.audit_time_slots(_db(spark, root))


def audit_enums(spark: SparkSession, root: str) -> DataFrame:
    return A.audit_enums(_db(spark, root))


def audit_one_target(spark: SparkSession, root: str) -> DataFrame:
    return A.audit_one_target(_db(spark, root))


def validate_alert_payloads(spark: SparkSession, root: str) -> DataFrame:
    return A.validate_alert_payloads(_db(spark, root))


# --- previews and lookups --------------------------------------------------


def patient_preview(spark: SparkSession, root: str) -> DataFrame:
    """Any five patients, as a quick look at the table."""
    return _db(spark, root)["patient"].select("id", "nom", "prenom").limit(5)


def patient_list(spark: SparkSession, root: str) -> DataFrame:
    """The twenty patients with the smallest ids (a bounded top-k)."""
    return (_db(spark, root)["patient"].select("id", "nom", "prenom", "date_naissance")
            .orderBy("id").limit(20))


def appointments_filter_equal(spark: SparkSession, root: str) -> DataFrame:
    return LK.home_visits(_db(spark, root)["rendez_vous"])


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return AN.table_row_counts(_db(spark, root))


def resolve_rpps_keys(spark: SparkSession, root: str) -> DataFrame:
    """Periods staged with their practitioner's RPPS, resolved back to practitioner ids."""
    db = _db(spark, root)
    pro = db["professionnel"]
    staging = (db["situation_exercice"]
               .join(pro.select(F.col("id").alias("_pid"), "rpps"),
                     F.col("professionnel_id") == F.col("_pid"), "inner")
               .select(F.col("id").alias("situation_id"), "rpps"))
    return resolve_keys(staging, pro, {"rpps": "rpps"}, "professionnel_id")


def value_set_practitioners(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return LK.value_set_practitioners(db["professionnel"], db["nomenclature"])


def structures_of(spark: SparkSession, root: str) -> DataFrame:
    etab = _db(spark, root)["etablissement"]
    return LK.structures_of(etab, LK.entities_of_type(etab, "EJ_CLP"))


def practice_periods(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    view = _views(spark, root)["v_situation_exercice"]
    return LK.practice_periods(view, LK.with_profession(db["professionnel"], "SAGF"))


def conditions_by_code(spark: SparkSession, root: str) -> DataFrame:
    codes = spark.createDataFrame([("A00",), ("H31",), ("O62",)], "code string")
    return LK.conditions_by_code(_db(spark, root)["pathologie"], codes)


def care_links(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return LK.care_links(db["cercle_de_soin"], LK.born_in(db["patient"], 1950))


def agenda(spark: SparkSession, root: str) -> DataFrame:
    return LK.agenda_of_health_centres(_db(spark, root))


def patient_documents(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return LK.patient_documents(_views(spark, root)["v_document"],
                                LK.born_in(db["patient"], 1950),
                                "2024-01-01T00:00:00Z", "2025-01-01T00:00:00Z")


def patient_results(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return LK.patient_results(_views(spark, root)["v_analyse_resultat"],
                              LK.born_in(db["patient"], 1950), "2023-01-01", "2024-01-01")


def unread_alerts(spark: SparkSession, root: str) -> DataFrame:
    db = _db(spark, root)
    return LK.unread_alerts(db["alerte"], LK.with_profession(db["professionnel"], "MEDG"))


# --- functions and writes --------------------------------------------------


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Patients renumbered after a high-water mark; the new mark is recorded."""
    mark = 1_000_000_000_000_000
    staged = _db(spark, root)["patient"].select(F.col("id").alias("old_id"))
    numbered = IDS.assign_ids(staged, ["old_id"], after=mark)
    store = TableStore(spark, fresh_work_dir(spark, "assign_ids"))
    path = store.write("patient_ids", numbered, "assign_ids")
    written = spark.read.parquet(path)
    high = written.agg(F.coalesce(F.max("new_id"), F.lit(mark)).alias("high_water"))
    store.replace_table("_high_water", high.select(F.lit("patient").alias("table_name"),
                                                   "high_water"))
    return written


def schedule_slot(spark: SparkSession, root: str) -> DataFrame:
    """A slot one day after 2026-06-01T08:00Z, 30 minutes long, for every facility."""
    start, end = slot(now="2026-06-01T08:00:00Z", lead=timedelta(days=1),
                      length=timedelta(minutes=30))
    return _db(spark, root)["etablissement"].select(
        F.col("id").alias("structure_id"), start.alias("date_heure_debut"),
        end.alias("date_heure_fin"))


def result_alert_payloads(spark: SparkSession, root: str) -> DataFrame:
    """An alert per prescribed result naming the patient and the analysis."""
    db = _db(spark, root)
    patients = db["patient"].select(F.col("id").alias("_pid"), F.col("nom").alias("_nom"))
    return (db["analyse_resultat"].filter(F.col("prescripteur_id").isNotNull())
            .join(patients, F.col("patient_id") == F.col("_pid"), "inner")
            .select(F.col("id").alias("resultat_id"),
                    F.col("prescripteur_id").alias("cible_pro_id"),
                    F.lit("ANALYSE_RESULTAT").alias("type_code"),
                    json_object(patient=F.col("_nom"), analyse=F.col("type_analyse_code"))
                    .alias("payload_json")))


def delete_blockers_codes(spark: SparkSession, root: str) -> DataFrame:
    return D.delete_blockers(_db(spark, root))


def export_view_json(spark: SparkSession, root: str) -> DataFrame:
    """The lab-result view written as JSON lines, read back as (id, json)."""
    view = _views(spark, root)["v_analyse_resultat"]
    folder = export_json_lines(view, fresh_work_dir(spark, "export_view_json"))
    return (spark.read.text(folder)
            .select(F.get_json_object("value", "$.id").cast("long").alias("id"),
                    F.col("value").alias("json")))


def read_only_sql(spark: SparkSession, root: str) -> DataFrame:
    """One read-only query through the guarded SQL entry point."""
    return SQ.read_only_sql(spark, _db(spark, root), """
        SELECT type_analyse_code, type_analyse_libelle, count(*) AS n_results,
               count(DISTINCT patient_id) AS n_patients
        FROM v_analyse_resultat
        GROUP BY type_analyse_code, type_analyse_libelle""")


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """All audits, written as one violations table and read back."""
    store = TableStore(spark, fresh_work_dir(spark, "integrity_audit"))
    path = store.replace_table("violations", A.integrity_audit(_db(spark, root)), "audit")
    return spark.read.parquet(path)


# --- analytics ---------------------------------------------------------------


def patient_summary(spark: SparkSession, root: str) -> DataFrame:
    return AN.patient_summary(_db(spark, root))


def facility_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    return AN.facility_monthly_activity(_db(spark, root))


def lab_turnaround_stats(spark: SparkSession, root: str) -> DataFrame:
    return AN.lab_turnaround_stats(_db(spark, root))


def approx_turnaround_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return AN.approx_turnaround_quantiles(_db(spark, root))


def approx_distinct_patients_per_lab_month(spark: SparkSession, root: str) -> DataFrame:
    return AN.approx_distinct_patients_per_lab_month(_db(spark, root))


def unread_message_backlog(spark: SparkSession, root: str) -> DataFrame:
    return AN.unread_message_backlog(_db(spark, root))


def ins_format_collisions(spark: SparkSession, root: str) -> DataFrame:
    return AN.ins_format_collisions(_db(spark, root)["patient"])


def thread_activity(spark: SparkSession, root: str) -> DataFrame:
    return AN.thread_activity(_db(spark, root)["msg_message"])


def care_team_lists(spark: SparkSession, root: str) -> DataFrame:
    return AN.care_team_lists(_db(spark, root)["cercle_de_soin"])


def alert_payload_fields(spark: SparkSession, root: str) -> DataFrame:
    return AN.alert_payload_fields(_db(spark, root)["alerte"])


# --- SQL capability queries -------------------------------------------------


def _sql(spark: SparkSession, root: str, name: str) -> DataFrame:
    return SQ.read_only_sql(spark, _db(spark, root), SQ.SQL_QUERIES[name])


def sql_predicates(spark: SparkSession, root: str) -> DataFrame:
    return _sql(spark, root, "sql_predicates")


def sql_outer_joins(spark: SparkSession, root: str) -> DataFrame:
    return _sql(spark, root, "sql_outer_joins")


def sql_range_join(spark: SparkSession, root: str) -> DataFrame:
    return _sql(spark, root, "sql_range_join")


def sql_subqueries(spark: SparkSession, root: str) -> DataFrame:
    return _sql(spark, root, "sql_subqueries")


def sql_lateral(spark: SparkSession, root: str) -> DataFrame:
    return _sql(spark, root, "sql_lateral")


def sql_aggregates(spark: SparkSession, root: str) -> DataFrame:
    return _sql(spark, root, "sql_aggregates")


def sql_grouping_sets(spark: SparkSession, root: str) -> DataFrame:
    return _sql(spark, root, "sql_grouping_sets")


def sql_window_ranking(spark: SparkSession, root: str) -> DataFrame:
    return _sql(spark, root, "sql_window_ranking")


def sql_window_frames(spark: SparkSession, root: str) -> DataFrame:
    return _sql(spark, root, "sql_window_frames")


def sql_sort_page(spark: SparkSession, root: str) -> DataFrame:
    return _sql(spark, root, "sql_sort_page")


def sql_set_ops(spark: SparkSession, root: str) -> DataFrame:
    return _sql(spark, root, "sql_set_ops")


def sql_scalars(spark: SparkSession, root: str) -> DataFrame:
    return _sql(spark, root, "sql_scalars")


# --- deletes -----------------------------------------------------------------


def _delete(spark: SparkSession, root: str, table: str, cohort: DataFrame,
            purpose: str) -> DataFrame:
    store = TableStore(spark, fresh_work_dir(spark, purpose))
    return D.delete_cascade(_db(spark, root), table, cohort, store, purpose)


def delete_patients_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Patients born before 1950, with everything that depends on them."""
    cohort = D.patients_born_before(_db(spark, root)["patient"], "1950-01-01")
    return _delete(spark, root, "patient", cohort, "delete_patients")


def delete_practitioners_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Podiatrists, with their dependent rows; documents, messages and results stay."""
    cohort = D.practitioners_with_profession(_db(spark, root)["professionnel"], "PODO")
    return _delete(spark, root, "professionnel", cohort, "delete_practitioners")


def delete_facilities_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Facilities with no legal entity, cascading to periods and alerts."""
    cohort = D.facilities_without_entity(_db(spark, root)["etablissement"])
    return _delete(spark, root, "structure", cohort, "delete_facilities")


def delete_threads_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Threads created before 2020 with their messages and recipients."""
    cohort = D.threads_created_before(_db(spark, root)["msg_message"],
                                      utc_instant("2020-01-01T00:00:00Z"))
    return _delete(spark, root, "msg_thread", cohort, "delete_threads")


def delete_conditions_set_null(spark: SparkSession, root: str) -> DataFrame:
    """Conditions coded Z*, detaching the care links that used them."""
    cohort = D.conditions_with_prefix(_db(spark, root)["pathologie"], "Z")
    return _delete(spark, root, "pathologie", cohort, "delete_conditions")


def delete_legal_entities(spark: SparkSession, root: str) -> DataFrame:
    """Legal entities of type EJ_SEL; their facilities stay, detached."""
    cohort = D.entities_of_type(_db(spark, root)["etablissement"], "EJ_SEL")
    return _delete(spark, root, "entite_juridique", cohort, "delete_legal_entities")


def delete_from_model(spark: SparkSession, root: str) -> DataFrame:
    """Old patients, podiatrists and facilities without an entity, deleted from a loaded model at once."""
    store = TableStore(spark, fresh_work_dir(spark, "delete_from_model"))
    BL.load_delivery(_db(spark, root), store, "initial")
    return D.delete_from_store(store, {
        "patient": D.patients_born_before(store.read("patient"), "1940-01-01"),
        "professionnel": D.practitioners_with_profession(store.read("professionnel"), "PODO"),
        "structure": D.facilities_without_entity(store.read("structure"))})


def repair_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rows that a loaded model had rejected and that load once misspelt codes and roles are repaired."""
    db, store = _db(spark, root), TableStore(spark, fresh_work_dir(spark, "repair_rejects"))
    BL.load_delivery(db, store, "initial")
    return RP.repair_rejects(db, store)


def merge_patients(spark: SparkSession, root: str) -> DataFrame:
    """Patient rows with one identity number merged, and every reference to them repointed."""
    return MG.merge_patients(_db(spark, root), TableStore(spark, fresh_work_dir(spark, "merge_patients")))


def coerce_types(spark: SparkSession, root: str) -> DataFrame:
    """The values of the text copies that do not convert to their declared types."""
    return SG.convert_staged(spark.read.parquet(extract_path(root, "extrait_texte")),
                             TableStore(spark, fresh_work_dir(spark, "coerce_types")))


def _loaded_model(spark: SparkSession, root: str, purpose: str, extracts: Sequence[str]) -> TableStore:
    """A new store with the model tables that come from the code lists and the given extracts."""
    store = TableStore(spark, fresh_work_dir(spark, purpose))
    db = _db(spark, root)
    BL.load_delivery({name: db[name] for name in ("nomenclature", *extracts)}, store, "initial")
    return store


def facility_directory(spark: SparkSession, root: str) -> DataFrame:
    """Professions practising at each facility, asked by SQL over a loaded model."""
    store = _loaded_model(spark, root, "facility_directory", (
        "etablissement", "professionnel", "situation_exercice"))
    return SQ.read_only_model_sql(store, SQ.FACILITY_DIRECTORY)


def patient_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's care links, appointments, documents, messages and results in time order."""
    return RC.patient_timeline(_db(spark, root), TableStore(spark, fresh_work_dir(spark, "patient_timeline")))


def patient_record_export(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's care record from a loaded model as one nested row, also written as JSON lines."""
    store = _loaded_model(spark, root, "patient_records", (
        "etablissement", "professionnel", "patient", "pathologie", "cercle_de_soin", "rendez_vous",
        "document_sante", "analyse_resultat"))
    return RC.export_patient_records(store.snapshot(MODEL_TABLES), store, fresh_work_dir(spark, "records_json"))


def research_export(spark: SparkSession, root: str) -> DataFrame:
    """Lab results, and care-team links beside them, in which no person can be recognised.

    The environment variable SANTELAKE_RESEARCH_SECRET holds the secret of the
    persons' keys.  Without it each run draws a new one and forgets it.
    """
    store = _loaded_model(spark, root, "research_model", (
        "etablissement", "professionnel", "patient", "pathologie", "cercle_de_soin", "analyse_resultat"))
    secret = os.environ.get("SANTELAKE_RESEARCH_SECRET") or secrets.token_hex(32)
    return RS.research_export(store.snapshot(MODEL_TABLES),
                              TableStore(spark, fresh_work_dir(spark, "research_export")), secret)


def prepare_appointments(spark: SparkSession, root: str) -> DataFrame:
    """What to know before each appointment of January 2026, from a loaded model stored by lookup key."""
    loaded = _loaded_model(spark, root, "appointments_model", (
        "etablissement", "professionnel", "patient", "pathologie", "cercle_de_soin", "rendez_vous",
        "document_sante", "analyse_resultat", "alerte"))
    store = TableStore(spark, fresh_work_dir(spark, "prepare_appointments"))
    PR.store_for_preparation(loaded.snapshot(MODEL_TABLES), store)
    return PR.prepare_appointments(store, utc_instant("2026-01-01T00:00:00Z"), utc_instant("2026-02-01T00:00:00Z"))


def shared_patients(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of practitioners by the patients they care for at the same time."""
    return AN.shared_patients(_chain(spark, root).care_teams.rows)


# --- bulk load and streams ---------------------------------------------------


def bulk_load_model(spark: SparkSession, root: str) -> DataFrame:
    """All twelve extracts loaded into the 26 model tables of a new store."""
    return BL.bulk_load_model(spark, root, fresh_work_dir(spark, "bulk_load"))


def stream_load_messages(spark: SparkSession, root: str) -> DataFrame:
    """The message feed loaded as a stream into a new store."""
    chain = _chain(spark, root)
    return ST.stream_load_messages(spark, root, fresh_work_dir(spark, "stream_messages"),
                                   chain.practitioners.rows, chain.patients.rows)


def stream_unread_alerts(spark: SparkSession, root: str) -> DataFrame:
    return ST.stream_unread_alerts(spark, root, fresh_work_dir(spark, "stream_alerts"))


def stream_lab_results_per_lab_day(spark: SparkSession, root: str) -> DataFrame:
    return ST.stream_lab_results_per_lab_day(spark, root,
                                             fresh_work_dir(spark, "stream_lab_results"))


def stream_result_alerts(spark: SparkSession, root: str) -> DataFrame:
    """An alert to the prescriber of each streamed lab result that no loaded alert names."""
    return ST.stream_result_alerts(spark, root, fresh_work_dir(spark, "stream_result_alerts"),
                                   _chain(spark, root))


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """A bulk load into a new store, then its rejected rows by table and reason."""
    store_root = fresh_work_dir(spark, "bulk_load")
    BL.bulk_load_model(spark, root, store_root)
    return BL.quarantine_summary(spark, store_root)


def result_alert_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per analysis type, the results an alert payload names."""
    return AN.result_alert_coverage(_db(spark, root))


def open_links_without_appointment(spark: SparkSession, root: str) -> DataFrame:
    """Open care-team links with no shared appointment since they started."""
    return AN.open_links_without_appointment(_db(spark, root))


def double_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of overlapping appointments of one practitioner."""
    return AN.double_bookings(_db(spark, root)["rendez_vous"])


def care_teams_with_latest_alert(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's care team beside the latest alert about the patient."""
    db = _db(spark, root)
    return AN.care_teams_with_latest_alert(db["cercle_de_soin"], db["alerte"])


def apply_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Recipients and alerts as entered, completed with the model's defaults and stored."""
    now = utc_instant("2026-06-01T08:00:00Z")
    store = TableStore(spark, fresh_work_dir(spark, "apply_defaults"))
    done = {}
    for table, source in (("message_destinataire", "destinataire_saisie"), ("alerte", "alerte_saisie")):
        entered = spark.read.parquet(extract_path(root, source))
        defaults = {"lu": F.lit(False), "created_at": now}
        completed = entered.select("id", *[
            F.when(F.array_contains("colonnes", c), F.col(c)).otherwise(
                defaults.get(c, F.lit(None)).cast(entered.schema[c].dataType)).alias(c)
            for c in entered.columns if c not in ("id", "colonnes")])
        if table == "alerte":
            completed = completed.withColumn("cible_struct_id", F.lit(None).cast("long"))
        done[table] = store.write_read(table, completed, "defaults")
    store.commit("defaults", {table: path for table, (path, _) in done.items()})
    return union_all([
        rows.select(F.lit(table).alias("table_name"), "id", "lu",
                    (F.col("created_at") if "created_at" in rows.columns
                     else F.lit(None).cast("timestamp")).alias("created_at"))
        for table, (_, rows) in done.items()])
