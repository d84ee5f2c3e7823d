"""What to know before an appointment: care team, latest result and document, unread alerts.

The model tables are stored by the key they are looked up by, so preparing a
month reads that month's appointments and the parts that hold their patients
and practitioners.  Facts are first reduced to one row per person and day.  An
appointment is then compared with days, which the calendar bounds, and with
single facts only on its own day.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from santelake.functions.time import utc_date
from santelake.sources.layout import rows_between, rows_of, store_by_key, store_by_month
from santelake.sources.store import TableStore


def store_for_preparation(model: Mapping[str, DataFrame], store: TableStore, rows_per_part: int = 1_000_000) -> None:
    """Store appointments with their participants by month, and what concerns persons by person."""
    appointments = model["rendez_vous"].select(F.col("id").alias("rdv_id"), F.col("date_heure_debut").alias("start"))
    for kind in ("patient", "professionnel"):
        members = (model[f"rdv_{kind}"].groupBy("rdv_id")
                   .agg(F.collect_set(f"{kind}_id").alias(f"{kind}_ids")))
        appointments = appointments.join(members, "rdv_id", "left")
    store_by_month(store, "appointments", appointments, "start", "appointments")
    unread = model["alerte"].filter(~F.col("lu") & F.col("cible_pro_id").isNotNull())
    store_by_key(store, {
        "care_links": (model["cercle_de_soin"].select("patient_id", "professionnel_id", "date_debut", "date_fin"),
                       "patient_id"),
        "results": (model["analyse_resultat"].select("patient_id", "id", "date_resultat"), "patient_id"),
        "documents": (model["document"].filter("patient_id IS NOT NULL").select("patient_id", "id", "created_at"),
                      "patient_id"),
        "unread_alerts": (unread.select("cible_pro_id", "id", "created_at"), "cible_pro_id"),
    }, "persons", rows_per_part)


def _on_earlier_days(days: DataFrame, facts: DataFrame, person: str, per_day: Column, over_days: Column) -> DataFrame:
    """For each (person, day) of ``days``, ``over_days`` of the per-day values of ``facts`` before that day.

    ``facts`` has the person and ``at_day``; the daily value is called ``value``.
    """
    daily = facts.groupBy(person, "at_day").agg(per_day.alias("value"))
    return (days.join(daily, person).filter(F.col("at_day") < F.col("day"))
            .groupBy(person, "day").agg(over_days))


def _same_day(visits: DataFrame, facts: DataFrame, person: str, value: Column) -> DataFrame:
    """For each (person, start) of ``visits``, ``value`` of the facts of that day before the start."""
    return (visits.select(person, "day", "start").distinct()
            .join(facts.withColumnRenamed("at_day", "day"), [person, "day"])
            .filter(F.col("created_at") < F.col("start"))
            .groupBy(person, "start").agg(value))


def prepare_appointments(store: TableStore, lo: Column, hi: Column) -> DataFrame:
    """One row per patient of each appointment that starts in [lo, hi).

    ``care_team`` lists the practitioners in charge of the patient on the day,
    ``last_result_id`` and ``last_document_id`` are the latest before the day and
    the start, and ``n_unread_alerts`` counts those of the appointment's practitioners.
    """
    month = rows_between(store, "appointments", "start", lo, hi).withColumn("day", utc_date("start"))

    def participants(kind: str) -> DataFrame:
        each = month.select("rdv_id", "start", "day", F.explode(f"{kind}_ids").alias(f"{kind}_id"))
        return store.write_read(f"_{kind}_visits", each)[1]

    visits, staff = participants("patient"), participants("professionnel")
    patient_days = visits.select("patient_id", "day").distinct()

    links = (rows_of(store, "care_links", visits, "patient_id")
             .groupBy("patient_id", "professionnel_id", "date_debut")
             .agg(F.max(F.coalesce("date_fin", F.lit("9999-12-31").cast("date"))).alias("date_fin")))
    team = (patient_days.join(links, "patient_id").filter(F.col("day").between(F.col("date_debut"), F.col("date_fin")))
            .groupBy("patient_id", "day").agg(F.array_sort(F.collect_set("professionnel_id")).alias("care_team")))

    results = rows_of(store, "results", visits, "patient_id").withColumnRenamed("date_resultat", "at_day")
    last_result = _on_earlier_days(patient_days, results, "patient_id", F.max("id"),
                                   F.max_by("value", "at_day").alias("last_result_id"))

    documents = rows_of(store, "documents", visits, "patient_id").withColumn("at_day", utc_date("created_at"))
    latest = F.max(F.struct("created_at", "id"))
    earlier_document = _on_earlier_days(patient_days, documents, "patient_id", latest,
                                        F.max("value")["id"].alias("_earlier_document"))
    document_today = _same_day(visits, documents, "patient_id", latest["id"].alias("_document_today"))

    alerts = (rows_of(store, "unread_alerts", staff, "professionnel_id")
              .withColumnRenamed("cible_pro_id", "professionnel_id").withColumn("at_day", utc_date("created_at")))
    staff_days = staff.select("professionnel_id", "day").distinct()
    earlier_alerts = _on_earlier_days(staff_days, alerts, "professionnel_id", F.count("id"),
                                      F.sum("value").alias("_earlier"))
    alerts_today = _same_day(staff, alerts, "professionnel_id", F.count("id").alias("_today"))
    unread = (staff.join(earlier_alerts, ["professionnel_id", "day"], "left")
              .join(alerts_today, ["professionnel_id", "start"], "left").groupBy("rdv_id")
              .agg(F.sum(F.coalesce("_earlier", F.lit(0)) + F.coalesce("_today", F.lit(0))).alias("n_unread")))

    by_day, by_start = ["patient_id", "day"], ["patient_id", "start"]
    return (visits.join(team, by_day, "left").join(last_result, by_day, "left").join(earlier_document, by_day, "left")
            .join(document_today, by_start, "left").join(unread, "rdv_id", "left")
            .select("rdv_id", "patient_id",
                    F.coalesce("care_team", F.array().cast("array<bigint>")).alias("care_team"), "last_result_id",
                    F.coalesce("_document_today", "_earlier_document").alias("last_document_id"),
                    F.coalesce("n_unread", F.lit(0)).cast("long").alias("n_unread_alerts")))
