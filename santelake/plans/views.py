"""The five enriched views.

Each view is a star join onto primary keys, so on valid data it has exactly
one row per base row.  Inner joins drop base rows whose mandatory code or
parent is unknown; left joins keep rows whose optional parent is absent and
fill its columns with NULL.  Views stay lazy: a filter on a view reaches the
base table's Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from santelake.plans.loaders import known_codes

RDV_COLUMNS = ("id", "structure_id", "type_rdv_code", "date_heure_debut", "date_heure_fin",
               "lieu", "objet")


def labels(codes: DataFrame, liste: str, code_alias: str, label_alias: str) -> DataFrame:
    """(code, libelle) of one code list under the given names; one row per code."""
    return codes.filter(F.col("liste") == liste).select(
        F.col("code").alias(code_alias), F.col("libelle").alias(label_alias))


def _names(df: DataFrame, key: str, **renames: str) -> DataFrame:
    return df.select(F.col("id").alias(key), *[F.col(src).alias(dst)
                                               for dst, src in renames.items()])


def v_professionnel(professionnel: DataFrame, codes: DataFrame) -> DataFrame:
    base = professionnel.columns
    prof = labels(codes, "tre_profession", "_prof_code", "profession_libelle")
    dipl = labels(codes, "tre_diplome", "_dipl_code", "diplome_libelle")
    return (professionnel
            .join(prof, F.col("profession_code") == F.col("_prof_code"), "inner")
            .join(dipl, F.col("diplome_code") == F.col("_dipl_code"), "inner")
            .select(*base, "profession_libelle", "diplome_libelle"))


def v_situation_exercice(situation: DataFrame, professionnel: DataFrame,
                         etablissement: DataFrame, codes: DataFrame) -> DataFrame:
    base = situation.columns
    pro = _names(professionnel, "_pro_id", pro_nom="nom", pro_prenom="prenom")
    fac = _names(etablissement, "_fac_id", structure_nom="nom")
    mode = labels(codes, "tre_mode_exercice", "_mode_code", "mode_exercice_libelle")
    return (situation
            .join(pro, F.col("professionnel_id") == F.col("_pro_id"), "inner")
            .join(fac, F.col("structure_id") == F.col("_fac_id"), "inner")
            .join(mode, F.col("mode_exercice_code") == F.col("_mode_code"), "inner")
            .select(*base, "pro_nom", "pro_prenom", "structure_nom", "mode_exercice_libelle"))


def v_rendez_vous(rendez_vous: DataFrame, etablissement: DataFrame,
                  codes: DataFrame) -> DataFrame:
    fac = _names(etablissement, "_fac_id", structure_nom="nom")
    kind = labels(codes, "tre_type_rdv", "_rdv_code", "type_rdv_libelle")
    return (rendez_vous.select(*RDV_COLUMNS)
            .join(fac, F.col("structure_id") == F.col("_fac_id"), "left")
            .join(kind, F.col("type_rdv_code") == F.col("_rdv_code"), "inner")
            .select(*RDV_COLUMNS, "structure_nom", "type_rdv_libelle"))


def v_document(document: DataFrame, professionnel: DataFrame, etablissement: DataFrame,
               codes: DataFrame) -> DataFrame:
    base = document.columns
    kind = labels(codes, "tre_type_doc", "_doc_code", "type_doc_libelle")
    pro = _names(professionnel, "_pro_id", auteur_pro_nom="nom", auteur_pro_prenom="prenom")
    fac = _names(etablissement, "_fac_id", auteur_struct_nom="nom")
    return (document
            .join(kind, F.col("type_document_code") == F.col("_doc_code"), "inner")
            .join(pro, F.col("auteur_prof_id") == F.col("_pro_id"), "left")
            .join(fac, F.col("auteur_struct_id") == F.col("_fac_id"), "left")
            .select(*base, "type_doc_libelle", "auteur_pro_nom", "auteur_pro_prenom",
                    "auteur_struct_nom"))


def v_analyse_resultat(results: DataFrame, patient: DataFrame, professionnel: DataFrame,
                       etablissement: DataFrame, codes: DataFrame) -> DataFrame:
    base = results.columns
    kind = labels(codes, "tre_type_analyse", "_ana_code", "type_analyse_libelle")
    pat = _names(patient, "_pat_id", patient_nom="nom", patient_prenom="prenom")
    pro = _names(professionnel, "_pro_id", prescripteur_nom="nom", prescripteur_prenom="prenom")
    lab = _names(etablissement, "_lab_id", labo_nom="nom")
    return (results
            .join(kind, F.col("type_analyse_code") == F.col("_ana_code"), "inner")
            .join(pat, F.col("patient_id") == F.col("_pat_id"), "inner")
            .join(pro, F.col("prescripteur_id") == F.col("_pro_id"), "left")
            .join(lab, F.col("laboratoire_id") == F.col("_lab_id"), "left")
            .select(*base, "type_analyse_libelle", "patient_nom", "patient_prenom",
                    "prescripteur_nom", "prescripteur_prenom", "labo_nom"))


def all_views(db: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The five views over the extracts in ``db``."""
    codes = known_codes(db["nomenclature"])
    return {
        "v_professionnel": v_professionnel(db["professionnel"], codes),
        "v_situation_exercice": v_situation_exercice(
            db["situation_exercice"], db["professionnel"], db["etablissement"], codes),
        "v_rendez_vous": v_rendez_vous(db["rendez_vous"], db["etablissement"], codes),
        "v_document": v_document(db["document_sante"], db["professionnel"],
                                 db["etablissement"], codes),
        "v_analyse_resultat": v_analyse_resultat(
            db["analyse_resultat"], db["patient"], db["professionnel"],
            db["etablissement"], codes),
    }


def register_views(spark: SparkSession, db: Mapping[str, DataFrame]) -> list[str]:
    """Register the extracts and the five views as temporary views; returns their names."""
    names = []
    for name in db:
        db[name].createOrReplaceTempView(name)
        names.append(name)
    for name, view in all_views(db).items():
        view.createOrReplaceTempView(name)
        names.append(name)
    return names
