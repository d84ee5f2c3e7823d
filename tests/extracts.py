"""Small made-up extracts for tests that write out their rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from santelake.catalog import CODE_LISTS, EXTRACT_SCHEMAS

NOON = dt.datetime(2025, 1, 1, 12, tzinfo=dt.timezone.utc)
DAY = NOON.date()


def made_up_extracts(spark: SparkSession, **rows: list[tuple]) -> dict[str, DataFrame]:
    """The twelve extracts with the given rows; every code list holds the code 'C'."""
    rows = {"nomenclature": [(liste, "C", "label") for liste in CODE_LISTS], **rows}
    return {name: spark.createDataFrame(rows.get(name, []), schema)
            for name, schema in EXTRACT_SCHEMAS.items()}


def practitioner(number: int, rpps: str | None = None) -> tuple:
    return (number, rpps or f"r{number}", "Nom", "Prenom", "C", "C")


def patient(number: int, ins: str | None = None, name: str = "Nom") -> tuple:
    return (number, ins, name, "Prenom", DAY)


def message(number: int, recipients: list[tuple], thread: int = 1) -> tuple:
    return (number, thread, f"about {number}", NOON, "secretaire", None, None, "text", NOON, recipients)


def to_practitioner(number: int, practitioner_id: int) -> tuple:
    return (number, "professionnel", practitioner_id, None, None)
