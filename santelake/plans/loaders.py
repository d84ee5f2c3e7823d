"""Loaders: raw extracts to validated, deduplicated model tables.

Every loader takes the extract and the already loaded parents it checks
against, and returns a ``Loaded``: usually its checked rows (every row with
the first rule it broke, in one pass of ``mark_failures``) and the business
key on which the first row by id wins (``keep_first``).  References are left
joins onto parent keys.  Rejected rows carry their reason to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from santelake.catalog import ALERT_TYPES, CODE_LISTS, SENDER_ROLES, VALUE_SET, VALUE_SET_OF
from santelake.functions.json_payload import INVALID, check_payload
from santelake.operators.validate import (REASON, AllBut, Loaded, flag_reference,
                                          mark_failures, not_null, one_per_id,
                                          split_checked)

Parent = DataFrame | AllBut

FACILITY_COLUMNS = ("id", "nom", "type_identifiant_code", "identifiant", "entite_juridique_id")
RDV_COLUMNS = ("id", "structure_id", "type_rdv_code", "date_heure_debut", "date_heure_fin",
               "lieu", "objet")
MESSAGE_COLUMNS = ("id", "thread_id", "sender_role", "sender_pro_id", "sender_patient_id",
                   "contenu", "created_at")
RECIPIENT_COLUMNS = ("id", "message_id", "role", "pro_id", "patient_id", "lu")


def known_codes(nomenclature: DataFrame) -> DataFrame:
    """Every code of every list once, labelled or not: what a row's code may name."""
    return nomenclature.filter(F.col("code").isNotNull()).dropDuplicates(["liste", "code"])


def code_keys(codes: DataFrame, liste: str) -> DataFrame:
    """The codes of one list, one row each, as column ``id`` for reference checks."""
    return codes.filter(F.col("liste") == liste).select(F.col("code").alias("id"))


def _with_flags(df: DataFrame, refs: list[tuple[str, Parent, str]]) -> DataFrame:
    for column, parent, flag in refs:
        df = flag_reference(df, column, parent, flag)
    return df


def _flag_checks(refs: list[tuple[str, Parent, str]]) -> list:
    return [(f"{'unknown_code' if flag.startswith('code_') else 'foreign_key'}:{column}",
             F.col(flag)) for column, _, flag in refs]


def _checked(df: DataFrame, required: tuple[str, ...], refs: list, extra: list = ()
             ) -> DataFrame:
    """The rows with ``_reason``: the first failing not-null, extra or reference check.

    Reference flags are dropped.
    """
    columns = df.columns
    flagged = _with_flags(df, refs)
    checks = not_null(*required) + list(extra) + _flag_checks(refs)
    return mark_failures(flagged, checks).select(*columns, REASON)


def _split(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (marked.filter(F.col(REASON).isNull()).drop(REASON),
            marked.filter(F.col(REASON).isNotNull()))


def _union_rejected(*frames: DataFrame) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# ---------------------------------------------------------------------------
# Code lists and directory
# ---------------------------------------------------------------------------

def load_code_lists(nomenclature: DataFrame) -> Loaded:
    """The nine code lists and the authorized-profession value set.

    A value-set code loads only if it is a profession code; a repeated
    (liste, code) pair loads once.
    """
    columns = nomenclature.columns
    listed = F.col("liste").isin(*CODE_LISTS, VALUE_SET)
    labelled = (F.col("liste") == VALUE_SET) | F.col("libelle").isNotNull()
    good, bad = split_checked(nomenclature, [("unknown_list", listed),
                                             ("not_null:code", F.col("code").isNotNull()),
                                             ("not_null:libelle", labelled)])
    professions = (good.filter(F.col("liste") == VALUE_SET_OF)
                   .select(F.col("code").alias("id")).distinct())
    flagged = flag_reference(good.withColumn("_vs_code", F.when(F.col("liste") == VALUE_SET,
                                                                F.col("code"))),
                             "_vs_code", professions, "_in_list")
    good2, bad2 = split_checked(flagged, [("foreign_key:code", F.col("_in_list"))])
    rows = good2.select(*columns).dropDuplicates(["liste", "code"])
    return Loaded(rows, _union_rejected(bad.select(*columns, REASON),
                                        bad2.select(*columns, REASON)))


def load_legal_entities(etablissement: DataFrame, codes: DataFrame) -> Loaded:
    """One legal entity per entity id, taken from its facility with the smallest id.

    A SIRET carried by several entity ids loads only for the smallest one.
    """
    owned = etablissement.filter(F.col("entite_juridique_id").isNotNull())
    refs = [("ej_type_code", code_keys(codes, "tre_type_entite_juridique"), "code_ej_type")]
    good, bad = _split(_checked(owned, ("ej_siret", "ej_raison_sociale", "ej_type_code"),
                                refs))
    first = (good.groupBy("entite_juridique_id")
             .agg(F.min(F.struct("id", "ej_siret", "ej_raison_sociale", "ej_type_code"))
                  .alias("f"))
             .select("entite_juridique_id", "f.*", F.lit(None).cast("string").alias(REASON)))
    checked = first.unionByName(bad.select(*first.columns)).select(
        F.col("entite_juridique_id").alias("id"), F.col("ej_siret").alias("siret"),
        F.col("ej_raison_sociale").alias("raison_sociale"),
        F.col("ej_type_code").alias("type_code"), REASON)
    return Loaded(checked=checked, keys=("siret",))


def load_facilities(etablissement: DataFrame, codes: DataFrame,
                    entities: DataFrame) -> Loaded:
    """Facilities; the first row per (identifier type, identifier) wins."""
    base = etablissement.select(*FACILITY_COLUMNS)
    refs = [("type_identifiant_code", code_keys(codes, "tre_type_identifiant_structure"),
             "code_id_type"),
            ("entite_juridique_id", entities, "fk_entity")]
    checked = _checked(base, ("id", "nom", "type_identifiant_code", "identifiant"), refs)
    return Loaded(checked=checked, keys=("type_identifiant_code", "identifiant"))


def load_practitioners(professionnel: DataFrame, codes: DataFrame) -> Loaded:
    """Practitioners with known profession and diploma codes; first row per RPPS wins."""
    refs = [("profession_code", code_keys(codes, "tre_profession"), "code_profession"),
            ("diplome_code", code_keys(codes, "tre_diplome"), "code_diplome")]
    checked = _checked(professionnel, tuple(professionnel.columns), refs)
    return Loaded(checked=checked, keys=("rpps",))


def load_patients(patient: DataFrame) -> Loaded:
    """Patients; the first row per INS wins, rows without INS always load."""
    return Loaded(checked=_checked(patient, ("id", "nom", "prenom"), []), keys=("ins",))


def load_conditions(pathologie: DataFrame) -> Loaded:
    """Conditions with an id, a code and a label; codes may repeat."""
    return Loaded(checked=_checked(pathologie, ("id", "code", "libelle"), []))


# ---------------------------------------------------------------------------
# Care
# ---------------------------------------------------------------------------

def _period_ok() -> tuple[str, object]:
    return ("period", F.col("date_fin").isNull() | (F.col("date_fin") >= F.col("date_debut")))


def load_practice_periods(situation: DataFrame, codes: DataFrame, practitioners: Parent,
                          facilities: Parent) -> Loaded:
    """Practice periods; one open period per (practitioner, facility), smallest id wins."""
    refs = [("mode_exercice_code", code_keys(codes, "tre_mode_exercice"), "code_mode"),
            ("professionnel_id", practitioners, "fk_pro"),
            ("structure_id", facilities, "fk_fac")]
    required = ("id", "professionnel_id", "structure_id", "mode_exercice_code", "date_debut")
    return Loaded(checked=_checked(situation, required, refs, [_period_ok()]),
                  keys=("professionnel_id", "structure_id"), where=F.col("date_fin").isNull())


def load_care_teams(cercle: DataFrame, codes: DataFrame, patients: Parent,
                    practitioners: Parent, conditions: Parent) -> Loaded:
    """Care-team links; unique on the five-column key, a NULL condition never colliding."""
    refs = [("role_code", code_keys(codes, "tre_role_cercle"), "code_role"),
            ("patient_id", patients, "fk_patient"),
            ("professionnel_id", practitioners, "fk_pro"),
            ("pathologie_id", conditions, "fk_condition")]
    required = ("id", "patient_id", "professionnel_id", "role_code", "date_debut")
    return Loaded(checked=_checked(cercle, required, refs, [_period_ok()]),
                  keys=("patient_id", "professionnel_id", "pathologie_id", "role_code",
                        "date_debut"))


# ---------------------------------------------------------------------------
# Agenda and documents
# ---------------------------------------------------------------------------

def load_appointments(rendez_vous: DataFrame, codes: DataFrame,
                      facilities: Parent) -> Loaded:
    """Appointments with a known type, a strictly positive slot and a known or no facility."""
    refs = [("type_rdv_code", code_keys(codes, "tre_type_rdv"), "code_rdv"),
            ("structure_id", facilities, "fk_fac")]
    slot = ("time_slot", F.col("date_heure_fin") > F.col("date_heure_debut"))
    required = ("id", "type_rdv_code", "date_heure_debut", "date_heure_fin")
    return Loaded(checked=_checked(rendez_vous, required, refs, [slot]), columns=RDV_COLUMNS)


def _participants(rendez_vous: DataFrame, appointments: DataFrame, column: str, kind: str,
                  parents: Parent) -> DataFrame:
    # A repeated participant is removed inside the row, so no shuffle is needed.
    elements = (rendez_vous.join(appointments.select("id"), "id", "left_semi")
                .select(F.col("id").alias("rdv_id"), F.lit(kind).alias("kind"),
                        F.explode(F.array_distinct(column)).alias("participant_id")))
    refs = [("participant_id", parents, "fk_participant")]
    return _checked(elements, ("participant_id",), refs)


def load_appointment_participants(rendez_vous: DataFrame, appointments: DataFrame,
                                  patients: Parent, practitioners: Parent) -> Loaded:
    """Participation rows (rdv_id, kind, participant_id) of loaded appointments."""
    patients_in = _participants(rendez_vous, appointments, "patient_ids", "patient", patients)
    practitioners_in = _participants(rendez_vous, appointments, "professionnel_ids",
                                     "professionnel", practitioners)
    key = ("rdv_id", "kind", "participant_id")
    return Loaded(checked=patients_in.unionByName(practitioners_in), columns=key, identity=key)


def load_documents(document: DataFrame, codes: DataFrame, patients: Parent,
                   practitioners: Parent, facilities: Parent) -> Loaded:
    """Document metadata with a known type and known or absent patient and authors."""
    refs = [("type_document_code", code_keys(codes, "tre_type_doc"), "code_doc"),
            ("patient_id", patients, "fk_patient"),
            ("auteur_prof_id", practitioners, "fk_pro"),
            ("auteur_struct_id", facilities, "fk_fac")]
    required = ("id", "type_document_code", "uri", "created_at")
    return Loaded(checked=_checked(document, required, refs))


# ---------------------------------------------------------------------------
# Messages
# ---------------------------------------------------------------------------

def _without_null_ids(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (df.filter(F.col("id").isNotNull()),
            df.filter(F.col("id").isNull()).withColumn(REASON, F.lit("not_null:id")))


def load_messages(feed: DataFrame, practitioners: Parent, patients: Parent,
                  repeated: DataFrame | None = None) -> Loaded:
    """Messages, once per message id, with a valid sender role and known sender ids.

    ``repeated`` may name the ids that stand in several rows, as for ``one_per_id``.
    """
    with_id, no_id = _without_null_ids(feed)
    refs = [("sender_pro_id", practitioners, "fk_pro"),
            ("sender_patient_id", patients, "fk_patient")]
    role = ("enum:sender_role", F.col("sender_role").isin(*SENDER_ROLES))
    checked = _checked(one_per_id(with_id, repeated=repeated),
                       ("thread_id", "sender_role", "contenu", "created_at"), refs, [role])
    return Loaded(checked=checked.unionByName(no_id), columns=MESSAGE_COLUMNS)


def loaded_feed(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """One feed row per loaded message."""
    return one_per_id(feed.filter(F.col("id").isNotNull())).join(
        messages.select("id"), "id", "left_semi")


def threads_of(feed: DataFrame) -> Loaded:
    """One thread per thread of ``feed``, which has one row per loaded message.

    The smallest message describes the thread.
    """
    threads = (feed.groupBy("thread_id")
               .agg(F.min(F.struct("id", "thread_sujet", "thread_created_at")).alias("f"))
               .select(F.col("thread_id").alias("id"), F.col("f.thread_sujet").alias("sujet"),
                       F.col("f.thread_created_at").alias("created_at")))
    return Loaded(checked=threads.withColumn(REASON, F.lit(None).cast("string")))


def load_threads(feed: DataFrame, messages: DataFrame) -> Loaded:
    """The threads of the loaded messages in ``feed``."""
    return threads_of(loaded_feed(feed, messages))


def recipient_target() -> Column:
    """The practitioner or patient that a recipient row names."""
    return F.coalesce("pro_id", "patient_id")


def check_recipients(feed: DataFrame, practitioners: Parent, patients: Parent) -> Loaded:
    """Recipients in the lists of ``feed``, which has one row per loaded message.

    A recipient names exactly the target of its role.  An id that stands in
    several places counts where the message id is smallest, first in the list.
    Of the recipients then left with one target in a message, the smallest id
    loads.  An omitted read flag becomes false.
    """
    elements = (feed.select(F.col("id").alias("message_id"),
                            F.posexplode("destinataires").alias("_position", "e"))
                .select("e.id", "message_id", "_position", "e.role", "e.pro_id", "e.patient_id",
                        "e.lu"))
    pro_target = ((F.col("role") == "professionnel") & F.col("pro_id").isNotNull()
                  & F.col("patient_id").isNull())
    pat_target = ((F.col("role") == "patient") & F.col("patient_id").isNotNull()
                  & F.col("pro_id").isNull())
    refs = [("pro_id", practitioners, "fk_pro"),
            ("patient_id", patients, "fk_patient")]
    checked = _checked(elements.withColumn("_target", recipient_target()), ("id", "role"), refs,
                       [("one_target", pro_target | pat_target)])
    return Loaded(checked=checked, per_id=("message_id", "_position"),
                  keys=("message_id", "role", "_target"), columns=RECIPIENT_COLUMNS,
                  finish=lambda kept: kept.withColumn("lu", F.coalesce("lu", F.lit(False))))


def load_recipients(feed: DataFrame, messages: DataFrame, practitioners: Parent,
                    patients: Parent) -> Loaded:
    """Recipients of the loaded messages in ``feed``, as ``check_recipients`` has them."""
    return check_recipients(loaded_feed(feed, messages), practitioners, patients)


# ---------------------------------------------------------------------------
# Labs and alerts
# ---------------------------------------------------------------------------

def load_lab_results(results: DataFrame, codes: DataFrame, patients: Parent,
                     practitioners: Parent, facilities: Parent,
                     repeated: DataFrame | None = None) -> Loaded:
    """Lab results once per result id, with known type, patient, prescriber and lab.

    ``repeated`` may name the ids that stand in several rows, as for ``one_per_id``.
    """
    with_id, no_id = _without_null_ids(results)
    refs = [("type_analyse_code", code_keys(codes, "tre_type_analyse"), "code_analyse"),
            ("patient_id", patients, "fk_patient"),
            ("prescripteur_id", practitioners, "fk_pro"),
            ("laboratoire_id", facilities, "fk_lab")]
    checked = _checked(one_per_id(with_id, repeated=repeated),
                       ("patient_id", "type_analyse_code", "date_resultat"), refs)
    return Loaded(checked=checked.unionByName(no_id))


def load_alerts(alerte: DataFrame, practitioners: Parent, facilities: Parent) -> Loaded:
    """Alerts of the allowed type with a valid payload and known or absent targets.

    A payload with a repeated key loads with the key's last value; an omitted
    read flag becomes false.
    """
    columns = alerte.columns
    inspected = alerte.withColumn("_payload", check_payload(F.col("payload_json")))
    refs = [("cible_pro_id", practitioners, "fk_pro"),
            ("cible_struct_id", facilities, "fk_fac")]
    checks = [("enum:type_code", F.col("type_code").isin(*ALERT_TYPES)),
              ("invalid_json", F.coalesce(F.col("_payload.status"), F.lit("")) != INVALID)]
    checked = _checked(inspected, ("id", "created_at", "type_code", "payload_json"), refs,
                       checks)

    def finish(kept: DataFrame) -> DataFrame:
        return (kept.withColumn("payload_json", F.col("_payload.normalized"))
                .withColumn("lu", F.coalesce(F.col("lu"), F.lit(False))))

    return Loaded(checked=checked, columns=columns, finish=finish)
