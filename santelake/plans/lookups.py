"""Cohort lookups over the extracts and views.

Each lookup draws its key set from the tables themselves (a DataFrame), so
one call answers a whole cohort, and keeps its filters declarative so they
reach the Parquet scans.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from santelake.catalog import VALUE_SET
from santelake.functions.time import utc_instant
from santelake.operators.lookup import by_keys, filter_equal, in_range, in_value_set
from santelake.plans import views as V
from santelake.plans.loaders import known_codes


def born_in(patient: DataFrame, year: int) -> DataFrame:
    """Ids of patients born in ``year``; a NULL birth date never matches."""
    lo, hi = F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year + 1}-01-01").cast("date")
    return patient.filter(in_range("date_naissance", lo, hi)).select("id")


def with_profession(professionnel: DataFrame, code: str) -> DataFrame:
    return professionnel.filter(F.col("profession_code") == code).select("id")


def entities_of_type(etablissement: DataFrame, type_code: str) -> DataFrame:
    """Distinct non-NULL legal-entity ids of facilities whose entity has ``type_code``."""
    return (etablissement.filter((F.col("ej_type_code") == type_code)
                                 & F.col("entite_juridique_id").isNotNull())
            .select(F.col("entite_juridique_id").alias("id")).distinct())


def structures_of(etablissement: DataFrame, entity_keys: DataFrame) -> DataFrame:
    """All facility rows of the given legal entities."""
    return by_keys(etablissement, "entite_juridique_id", entity_keys)


def practice_periods(view: DataFrame, keys: DataFrame, by: str = "professionnel_id",
                     open_only: bool = True) -> DataFrame:
    """Practice periods (view rows) of practitioners or facilities; optionally open only."""
    rows = by_keys(view, by, keys)
    return rows.filter(F.col("date_fin").isNull()) if open_only else rows


def conditions_by_code(pathologie: DataFrame, codes: DataFrame) -> DataFrame:
    """Every condition row carrying one of the codes (exact text)."""
    return by_keys(pathologie, "code", codes, "code")


def care_links(cercle: DataFrame, keys: DataFrame, by: str = "patient_id") -> DataFrame:
    """A cohort's care-team links: by patient (care team) or practitioner (caseload)."""
    return by_keys(cercle, by, keys)


def agenda(view: DataFrame, facility_keys: DataFrame, lo: str, hi: str) -> DataFrame:
    """Appointments of facilities starting in [lo, hi)."""
    return by_keys(view, "structure_id", facility_keys).filter(
        in_range("date_heure_debut", utc_instant(lo), utc_instant(hi)))


def patient_documents(view: DataFrame, patient_keys: DataFrame, lo: str, hi: str) -> DataFrame:
    """Documents of patients created in [lo, hi)."""
    return by_keys(view, "patient_id", patient_keys).filter(
        in_range("created_at", utc_instant(lo), utc_instant(hi)))


def patient_results(view: DataFrame, patient_keys: DataFrame, lo: str, hi: str) -> DataFrame:
    """Lab results of patients dated in [lo, hi) (dates)."""
    return by_keys(view, "patient_id", patient_keys).filter(
        in_range("date_resultat", F.lit(lo).cast("date"), F.lit(hi).cast("date")))


def unread_alerts(alerte: DataFrame, keys: DataFrame, by: str = "cible_pro_id") -> DataFrame:
    """Unread alerts (an omitted flag counts as unread) of practitioners or facilities."""
    return by_keys(alerte, by, keys).filter(~F.coalesce(F.col("lu"), F.lit(False)))


def value_set_practitioners(professionnel: DataFrame, nomenclature: DataFrame) -> DataFrame:
    """Practitioners whose profession is in the authorized value set."""
    allowed = nomenclature.filter(F.col("liste") == VALUE_SET).select("code")
    return in_value_set(professionnel, "profession_code", allowed)


def home_visits(rendez_vous: DataFrame) -> DataFrame:
    """Home visits held at the patient's home."""
    return filter_equal(rendez_vous, type_rdv_code="VISD", lieu="Domicile")


# --- the standard cohorts --------------------------------------------------

def agenda_of_health_centres(db: Mapping[str, DataFrame]) -> DataFrame:
    """January 2025 agenda of the central laboratory and every 'Maison de santé'."""
    etab = db["etablissement"]
    central = etab.sparkSession.range(1, 2).select("id")
    keys = etab.filter(F.col("nom").startswith("Maison de santé")).select("id").union(central)
    view = V.v_rendez_vous(db["rendez_vous"], etab, _codes(db))
    return agenda(view, keys, "2025-01-01T00:00:00Z", "2025-02-01T00:00:00Z")


def _codes(db: Mapping[str, DataFrame]) -> DataFrame:
    return known_codes(db["nomenclature"])
