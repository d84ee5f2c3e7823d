"""Operational reports over the extracts.

Aggregations combine map-side before their shuffle, and reports that
combine several tables union their per-table rows and aggregate once
instead of chaining joins.  Identical re-delivered rows are counted once by
deduplicating on the row id first.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from santelake.catalog import EXTRACTS
from santelake.functions.json_payload import check_payload, variant_field
from santelake.functions.time import month_start, utc_date
from santelake.operators.validate import one_per_id
from santelake.plans.audits import recipient_elements


def table_row_counts(db: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of each extract, repeated and invalid rows included."""
    frames = [db[t].agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in EXTRACTS]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def patient_summary(db: Mapping[str, DataFrame]) -> DataFrame:
    """One row per patient: care links, appointments, documents, results, last result."""
    zero = F.lit(0).cast("long")
    none_date = F.lit(None).cast("date")

    def part(df, links=zero, rdv=zero, docs=zero, results=zero, last=none_date, known=False):
        return df.select(F.col("patient_id"), links.alias("l"), rdv.alias("a"),
                         docs.alias("d"), results.alias("r"), last.alias("last"),
                         F.lit(known).alias("known"))

    one = F.lit(1).cast("long")
    patients = part(db["patient"].select(F.col("id").alias("patient_id")), known=True)
    links = part(db["cercle_de_soin"].select("patient_id"), links=one)
    # Each appointment id is one row, so a repeated participant is removed in-row.
    rdv = part(db["rendez_vous"].select(
        F.explode(F.array_distinct("patient_ids")).alias("patient_id")), rdv=one)
    docs = part(db["document_sante"].filter(F.col("patient_id").isNotNull())
                .select("patient_id"), docs=one)
    results = part(one_per_id(db["analyse_resultat"]).select("patient_id", "date_resultat"),
                   results=one, last=F.col("date_resultat"))
    tall = patients.unionByName(links).unionByName(rdv).unionByName(docs).unionByName(results)
    return (tall.groupBy("patient_id")
            .agg(F.max("known").alias("known"), F.sum("l").alias("n_care_links"),
                 F.sum("a").alias("n_appointments"), F.sum("d").alias("n_documents"),
                 F.sum("r").alias("n_results"), F.max("last").alias("last_result_date"))
            .filter(F.col("known"))
            .drop("known"))


def facility_monthly_activity(db: Mapping[str, DataFrame]) -> DataFrame:
    """Appointments held and distinct results produced per facility and UTC month."""
    rdv = (db["rendez_vous"]
           .filter(F.col("structure_id").isNotNull() & F.col("date_heure_debut").isNotNull())
           .select("structure_id", month_start(utc_date("date_heure_debut")).alias("month"),
                   F.lit(1).cast("long").alias("a"), F.lit(0).cast("long").alias("r")))
    res = (one_per_id(db["analyse_resultat"].filter(F.col("laboratoire_id").isNotNull()
                                                    & F.col("date_resultat").isNotNull()))
           .select(F.col("laboratoire_id").alias("structure_id"),
                   month_start("date_resultat").alias("month"),
                   F.lit(0).cast("long").alias("a"), F.lit(1).cast("long").alias("r")))
    return (rdv.unionByName(res).groupBy("structure_id", "month")
            .agg(F.sum("a").alias("n_appointments"), F.sum("r").alias("n_results")))


def _turnaround(db: Mapping[str, DataFrame]) -> DataFrame:
    results = one_per_id(db["analyse_resultat"]).filter(
        F.col("date_prelevement").isNotNull() & F.col("date_resultat").isNotNull())
    return results.select("type_analyse_code",
                          F.datediff("date_resultat", "date_prelevement").alias("days"))


def lab_turnaround_stats(db: Mapping[str, DataFrame]) -> DataFrame:
    """Sample-to-result days per analysis type: count, mean, min, max."""
    return (_turnaround(db).groupBy("type_analyse_code")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("days").alias("mean_days"),
                 F.min("days").alias("min_days"), F.max("days").alias("max_days")))


def approx_turnaround_quantiles(db: Mapping[str, DataFrame], accuracy: int = 10_000
                                ) -> DataFrame:
    """Approximate median and 90th percentile of turnaround days per analysis type.

    ``percentile_approx`` keeps a bounded sketch per group, merged map-side;
    its rank error is at most n / accuracy.
    """
    return (_turnaround(db).groupBy("type_analyse_code")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("days", [0.5, 0.9], accuracy).alias("q"))
            .select("type_analyse_code", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90")))


def approx_distinct_patients_per_lab_month(db: Mapping[str, DataFrame], rsd: float = 0.01
                                           ) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per laboratory and month."""
    results = db["analyse_resultat"].filter(F.col("laboratoire_id").isNotNull()
                                            & F.col("date_resultat").isNotNull())
    return (results.groupBy("laboratoire_id", month_start("date_resultat").alias("month"))
            .agg(F.approx_count_distinct("patient_id", rsd).cast("double").alias("n_patients")))


def unread_message_backlog(db: Mapping[str, DataFrame]) -> DataFrame:
    """Messages received and still unread per practitioner (re-deliveries once)."""
    elements = recipient_elements(db["msg_message"]).filter(
        (F.col("role") == "professionnel") & F.col("pro_id").isNotNull())
    per_message = (elements.groupBy("pro_id", "message_id")
                   .agg(F.max((~F.coalesce(F.col("lu"), F.lit(False))).cast("int"))
                        .alias("unread")))
    return (per_message.groupBy("pro_id")
            .agg(F.count(F.lit(1)).alias("n_received"),
                 F.sum("unread").cast("long").alias("n_unread")))


def ins_format_collisions(patient: DataFrame) -> DataFrame:
    """Identity numbers equal once spaces are removed, held by two or more patients.

    Colliding numbers are found by a map-side aggregate first; only their
    rows are gathered into id lists.
    """
    rows = (patient.filter(F.col("ins").isNotNull() & F.col("id").isNotNull())
            .withColumn("ins_digits", F.regexp_replace("ins", " ", "")))
    colliding = (rows.groupBy("ins_digits")
                 .agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
                 .filter(F.col("lo") < F.col("hi")).select("ins_digits"))
    return (rows.join(colliding, "ins_digits", "left_semi")
            .groupBy("ins_digits")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.array_sort(F.collect_set("id")).alias("ids"),
                 (F.min("ins") != F.max("ins")).alias("formats_differ")))


def thread_activity(feed: DataFrame) -> DataFrame:
    """Per thread: messages, first and last time, distinct senders of each kind."""
    return (feed.groupBy("thread_id")
            .agg(F.count_distinct("id").alias("n_messages"),
                 F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
                 F.count_distinct("sender_pro_id").alias("n_pro_senders"),
                 F.count_distinct("sender_patient_id").alias("n_patient_senders")))


def care_team_lists(cercle: DataFrame) -> DataFrame:
    """Each patient's distinct care-team practitioners, ascending.

    ``collect_set`` merges map-side, so a patient's list holds distinct
    practitioners only, however many links repeat them.
    """
    return (cercle.filter(F.col("patient_id").isNotNull()
                          & F.col("professionnel_id").isNotNull())
            .groupBy("patient_id")
            .agg(F.array_sort(F.collect_set("professionnel_id")).alias("members"))
            .select("patient_id", "members", F.size("members").alias("n_members")))


def alert_payload_fields(alerte: DataFrame) -> DataFrame:
    """Patient, analysis and level fields of each alert's JSON object payload.

    A repeated key takes its last value; fields of the wrong JSON type are NULL.
    """
    parsed = (alerte.select("id", check_payload(F.col("payload_json")).alias("p"))
              .filter(F.col("p.plain").isNotNull())
              .select("id", F.try_parse_json(F.col("p.plain")).alias("v"))
              .filter(F.schema_of_variant("v").startswith("OBJECT")))
    return parsed.select(
        "id",
        variant_field(F.col("v"), "$.patient_id", "integer").alias("patient_id"),
        variant_field(F.col("v"), "$.analyse", "string").alias("analyse"),
        variant_field(F.col("v"), "$.niveau.code", "string").alias("niveau_code"))


def results_named(alerts: DataFrame) -> DataFrame:
    """The result ids that alert payloads hold as the integer ``resultat_id``, each once.

    A key that repeats counts with its last value.
    """
    return (alerts.select(check_payload(F.col("payload_json")).alias("p"))
            .filter(F.col("p.plain").isNotNull())
            .select(F.try_parse_json(F.col("p.plain")).alias("v"))
            .filter(F.schema_of_variant("v").startswith("OBJECT"))
            .select(variant_field(F.col("v"), "$.resultat_id", "integer").alias("resultat_id"))
            .filter(F.col("resultat_id").isNotNull()).distinct())


def result_alert_coverage(db: Mapping[str, DataFrame]) -> DataFrame:
    """Per analysis type: distinct results, and those named by an alert payload.

    A result counts as alerted when a valid JSON object payload holds its id
    as the integer ``resultat_id`` (the last value when the key repeats).
    The referenced ids are deduplicated before the join, so a result named by
    many alerts does not multiply rows.
    """
    named = results_named(db["alerte"])
    results = one_per_id(db["analyse_resultat"].filter(F.col("id").isNotNull()))
    flagged = results.join(named, F.col("id") == F.col("resultat_id"), "left")
    return (flagged.groupBy("type_analyse_code")
            .agg(F.count(F.lit(1)).alias("n_results"),
                 F.count("resultat_id").alias("n_alerted")))


def appointment_pairs(rendez_vous: DataFrame) -> DataFrame:
    """(patient_id, professionnel_id, day) of every appointment, day in UTC.

    Each appointment row is flattened into its own participant pairs, a
    product bounded by the row's two lists.
    """
    return (rendez_vous
            .select(F.explode(F.array_distinct("patient_ids")).alias("patient_id"),
                    "professionnel_ids", utc_date("date_heure_debut").alias("day"))
            .select("patient_id", F.explode(F.array_distinct("professionnel_ids"))
                    .alias("professionnel_id"), "day"))


def open_links_without_appointment(db: Mapping[str, DataFrame]) -> DataFrame:
    """Open care-team links whose patient and practitioner have met in no appointment
    on or after the link's start: follow-up gaps to act on.

    The pairs are reduced to the latest day per (patient, practitioner) first,
    so the anti join compares each link with one row.
    """
    latest = (appointment_pairs(db["rendez_vous"])
              .filter(F.col("patient_id").isNotNull() & F.col("professionnel_id").isNotNull())
              .groupBy("patient_id", "professionnel_id").agg(F.max("day").alias("_last")))
    links = db["cercle_de_soin"].filter(F.col("date_fin").isNull())
    met = ((F.col("patient_id") == F.col("_p")) & (F.col("professionnel_id") == F.col("_q"))
           & (F.col("_last") >= F.col("date_debut")))
    seen = latest.select(F.col("patient_id").alias("_p"), F.col("professionnel_id").alias("_q"),
                         "_last")
    return (links.join(seen, met, "left_anti")
            .select(F.col("id").alias("cercle_id"), "patient_id", "professionnel_id",
                    "role_code", "date_debut"))


def double_bookings(rendez_vous: DataFrame) -> DataFrame:
    """Pairs of appointments whose time slots overlap for one practitioner.

    Slots are compared within each UTC day they touch, so a busy practitioner's
    years are spread over many groups; a pair is reported on the day it begins.
    """
    slots = (rendez_vous.filter(F.col("date_heure_fin") > F.col("date_heure_debut"))
             .select("id", F.col("date_heure_debut").alias("start"), F.col("date_heure_fin").alias("end"),
                     F.explode(F.array_distinct("professionnel_ids")).alias("professionnel_id"))
             .filter(F.col("professionnel_id").isNotNull())
             .withColumn("day", F.explode(F.sequence(F.to_date("start"), F.to_date("end")))))
    a, b = slots.alias("a"), slots.alias("b")
    start = F.greatest("a.start", "b.start")
    return (a.join(b, (F.col("a.professionnel_id") == F.col("b.professionnel_id"))
                   & (F.col("a.day") == F.col("b.day")) & (F.col("a.id") < F.col("b.id"))
                   & (F.col("a.start") < F.col("b.end")) & (F.col("b.start") < F.col("a.end")))
            .filter(F.col("a.day") == F.to_date(start))
            .select("a.professionnel_id", F.col("a.id").alias("rdv_a"), F.col("b.id").alias("rdv_b"),
                    start.alias("overlap_start"), F.least("a.end", "b.end").alias("overlap_end")))


def care_teams_with_latest_alert(cercle: DataFrame, alerte: DataFrame) -> DataFrame:
    """Each patient's practitioners, ascending, and fields of the latest alert naming the patient.

    Fields of another JSON type are NULL; the later alert id wins a tie in time.
    """
    members = (cercle.filter(F.col("patient_id").isNotNull()).groupBy("patient_id")
               .agg(F.array_sort(F.collect_set("professionnel_id")).alias("members")))
    parsed = (alerte.select("id", "created_at", check_payload(F.col("payload_json")).alias("p"))
              .select("id", "created_at", F.try_parse_json(F.col("p.plain")).alias("v"))
              .filter(F.schema_of_variant("v").startswith("OBJECT")))
    seuils = F.try_variant_get("v", "$.niveau.seuils", "variant")
    whole = F.schema_of_variant(seuils).isin("ARRAY<BIGINT>", "ARRAY<VOID>")
    latest = (parsed.withColumn("patient_id", variant_field(F.col("v"), "$.patient_id", "integer"))
              .filter(F.col("patient_id").isNotNull())
              .select("patient_id", F.struct(
                  "created_at", F.col("id").alias("alert_id"),
                  variant_field(F.col("v"), "$.analyse", "string").alias("analyse"),
                  variant_field(F.col("v"), "$.resultat_id", "integer").alias("resultat_id"),
                  variant_field(F.col("v"), "$.niveau.code", "string").alias("niveau_code"),
                  F.when(whole, F.try_variant_get("v", "$.niveau.seuils", "array<bigint>")).alias("seuils"))
                  .alias("alert"))
              .groupBy("patient_id").agg(F.max("alert").alias("alert")))
    return members.join(latest, "patient_id", "left").select(
        "patient_id", "members", *[f"alert.{c}" for c in (
            "alert_id", "analyse", "resultat_id", "niveau_code", "seuils")])


def shared_patients(links: DataFrame) -> DataFrame:
    """Pairs of practitioners who care for a patient on a common day, with the number of such patients.

    ``since`` is the first day on which a pair shared any patient.  Repeated links
    are reduced to one per patient, practitioner and start before they are paired.
    """
    periods = (links.groupBy("patient_id", "professionnel_id", "date_debut")
               .agg(F.max(F.coalesce("date_fin", F.lit("9999-12-31").cast("date"))).alias("date_fin")))
    a, b = periods.alias("a"), periods.alias("b")
    together = a.join(b, (F.col("a.patient_id") == F.col("b.patient_id"))
                      & (F.col("a.professionnel_id") < F.col("b.professionnel_id"))
                      & (F.col("a.date_debut") <= F.col("b.date_fin"))
                      & (F.col("b.date_debut") <= F.col("a.date_fin")))
    return (together.groupBy(F.col("a.professionnel_id").alias("pro_a"), F.col("b.professionnel_id").alias("pro_b"),
                             F.col("a.patient_id").alias("patient_id"))
            .agg(F.min(F.greatest("a.date_debut", "b.date_debut")).alias("since"))
            .groupBy("pro_a", "pro_b")
            .agg(F.count(F.lit(1)).alias("n_patients"), F.min("since").alias("since")))
