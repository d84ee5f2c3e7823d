"""Extracts for research in which persons can be told apart but not recognised.

A person's key is a keyed hash (HMAC-SHA256) of the id.  Without the secret,
hashing every possible id does not lead back to a person.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from santelake.sources.store import TableStore

_BLOCK = 64  # bytes in a block of SHA-256


def secret_pads(spark: SparkSession, secret: str) -> tuple[Column, Column]:
    """The inner and outer key block of HMAC, as scalar subqueries.

    So the secret stays out of query plans, which are logged.
    """
    if len(secret) < 16:
        raise ValueError("the secret must have at least 16 characters")
    key = secret.encode()
    if len(key) > _BLOCK:
        raise ValueError(f"the secret must have at most {_BLOCK} bytes")
    padded = key.ljust(_BLOCK, b"\0")
    pads = spark.createDataFrame([(bytearray(b ^ 0x36 for b in padded), bytearray(b ^ 0x5C for b in padded))],
                                 "inner_pad binary, outer_pad binary")
    return pads.select("inner_pad").scalar(), pads.select("outer_pad").scalar()


def person_key(kind: str, column: str, pads: tuple[Column, Column]) -> Column:
    """The key of the person of this kind whose id is in ``column``; NULL for NULL."""
    message = F.concat(F.lit(f"{kind}:"), F.col(column).cast("string")).cast("binary")
    inner = F.unhex(F.sha2(F.concat(pads[0], message), 256))
    return F.sha2(F.concat(pads[1], inner), 256)


def research_export(model: Mapping[str, DataFrame], store: TableStore, secret: str) -> DataFrame:
    """Write lab results and care-team links without names, numbers, texts or ids to ``store``.

    Both tables have the same key for the same person, and so has every later
    export with the same secret.  Rows are stored in the order of their content,
    as the order of the model's rows could give persons away.  Returns the results.
    """
    pads = secret_pads(store.spark, secret)
    patient = person_key("patient", "patient_id", pads).alias("patient_key")
    born = model["patient"].select(F.col("id").alias("patient_id"), F.year("date_naissance").alias("birth_year"))
    conditions = model["pathologie"].select(F.col("id").alias("pathologie_id"), F.col("code").alias("pathologie_code"))
    tables = {
        "research_results": model["analyse_resultat"].join(born, "patient_id", "left").select(
            patient, person_key("professionnel", "prescripteur_id", pads).alias("prescripteur_key"),
            "birth_year", "type_analyse_code", "date_resultat"),
        "research_care_links": model["cercle_de_soin"].join(conditions, "pathologie_id", "left").select(
            patient, person_key("professionnel", "professionnel_id", pads).alias("professionnel_key"),
            "role_code", "pathologie_code", "date_debut", "date_fin"),
    }
    store.commit("research", {name: store.write(name, rows.repartitionByRange(*rows.columns).sortWithinPartitions(
        *rows.columns), "research") for name, rows in tables.items()})
    return store.read("research_results")
