"""Declarative catalog of the raw extracts and the model they load into.

Every generic operator (reader, audits, loaders, deletes) reads its rules
from here, so no table has hand-written validation code of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_TYPES = {
    "long": T.LongType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}

RECIPIENT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("role", T.StringType()),
    T.StructField("pro_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("lu", T.BooleanType()),
])


def _struct(*fields: str) -> T.StructType:
    out = []
    for spec in fields:
        name, kind = spec.split(":")
        if kind == "long[]":
            dtype = T.ArrayType(T.LongType())
        elif kind == "recipient[]":
            dtype = T.ArrayType(RECIPIENT)
        else:
            dtype = _TYPES[kind]
        out.append(T.StructField(name, dtype))
    return T.StructType(out)


# Declared schema of each raw extract, in column order.
EXTRACT_SCHEMAS: dict[str, T.StructType] = {
    "nomenclature": _struct("liste:string", "code:string", "libelle:string"),
    "etablissement": _struct(
        "id:long", "nom:string", "type_identifiant_code:string", "identifiant:string",
        "entite_juridique_id:long", "ej_siret:string", "ej_raison_sociale:string",
        "ej_type_code:string"),
    "professionnel": _struct(
        "id:long", "rpps:string", "nom:string", "prenom:string",
        "profession_code:string", "diplome_code:string"),
    "situation_exercice": _struct(
        "id:long", "professionnel_id:long", "structure_id:long",
        "mode_exercice_code:string", "date_debut:date", "date_fin:date"),
    "patient": _struct(
        "id:long", "ins:string", "nom:string", "prenom:string", "date_naissance:date"),
    "pathologie": _struct("id:long", "code:string", "libelle:string"),
    "cercle_de_soin": _struct(
        "id:long", "patient_id:long", "professionnel_id:long", "pathologie_id:long",
        "role_code:string", "date_debut:date", "date_fin:date"),
    "rendez_vous": _struct(
        "id:long", "structure_id:long", "type_rdv_code:string",
        "date_heure_debut:timestamp", "date_heure_fin:timestamp", "lieu:string",
        "objet:string", "patient_ids:long[]", "professionnel_ids:long[]"),
    "document_sante": _struct(
        "id:long", "patient_id:long", "auteur_prof_id:long", "auteur_struct_id:long",
        "type_document_code:string", "uri:string", "titre:string", "created_at:timestamp"),
    "msg_message": _struct(
        "id:long", "thread_id:long", "thread_sujet:string", "thread_created_at:timestamp",
        "sender_role:string", "sender_pro_id:long", "sender_patient_id:long",
        "contenu:string", "created_at:timestamp", "destinataires:recipient[]"),
    "analyse_resultat": _struct(
        "id:long", "patient_id:long", "prescripteur_id:long", "laboratoire_id:long",
        "type_analyse_code:string", "date_prelevement:date", "date_resultat:date",
        "fichier_uri:string", "resume_texte:string"),
    "alerte": _struct(
        "id:long", "type_code:string", "cible_pro_id:long", "cible_struct_id:long",
        "payload_json:string", "created_at:timestamp", "lu:boolean"),
}

EXTRACTS = tuple(EXTRACT_SCHEMAS)

# Text columns that hold a JSON document.
JSON_COLUMNS = ("payload_json",)

# Name used for the nested recipient elements of the message feed.
RECIPIENTS = "msg_message.destinataires"

# Columns the source schema allows to be NULL; every other column is required.
NULLABLE: dict[str, frozenset[str]] = {
    "etablissement": frozenset({"entite_juridique_id", "ej_siret", "ej_raison_sociale",
                                "ej_type_code"}),
    "professionnel": frozenset(),
    "situation_exercice": frozenset({"date_fin"}),
    "patient": frozenset({"ins", "date_naissance"}),
    "pathologie": frozenset(),
    "cercle_de_soin": frozenset({"pathologie_id", "date_fin"}),
    "rendez_vous": frozenset({"structure_id", "lieu", "objet"}),
    "document_sante": frozenset({"patient_id", "auteur_prof_id", "auteur_struct_id", "titre"}),
    "msg_message": frozenset({"thread_sujet", "sender_pro_id", "sender_patient_id"}),
    "analyse_resultat": frozenset({"prescripteur_id", "laboratoire_id", "date_prelevement",
                                   "fichier_uri", "resume_texte"}),
    "alerte": frozenset({"cible_pro_id", "cible_struct_id", "lu"}),
}
RECIPIENT_REQUIRED = ("id", "role")

# The nine code lists and the value set, as named in the nomenclature extract.
CODE_LISTS = (
    "tre_profession", "tre_diplome", "tre_mode_exercice", "tre_type_identifiant_structure",
    "tre_type_entite_juridique", "tre_role_cercle", "tre_type_rdv", "tre_type_doc",
    "tre_type_analyse",
)
VALUE_SET = "jdv_profession_autorisee"
VALUE_SET_OF = "tre_profession"

# Code columns of the extracts: (extract, column, code list).
CODE_REFS = (
    ("etablissement", "type_identifiant_code", "tre_type_identifiant_structure"),
    ("etablissement", "ej_type_code", "tre_type_entite_juridique"),
    ("professionnel", "profession_code", "tre_profession"),
    ("professionnel", "diplome_code", "tre_diplome"),
    ("situation_exercice", "mode_exercice_code", "tre_mode_exercice"),
    ("cercle_de_soin", "role_code", "tre_role_cercle"),
    ("rendez_vous", "type_rdv_code", "tre_type_rdv"),
    ("document_sante", "type_document_code", "tre_type_doc"),
    ("analyse_resultat", "type_analyse_code", "tre_type_analyse"),
)


@dataclass(frozen=True)
class IdRef:
    """A reference from an extract column to the id of a parent extract.

    ``shape`` is ``"column"`` for a plain column, ``"array"`` for the elements
    of a list column, and ``"recipient"`` for a field of the recipient
    elements of the message feed.
    """

    table: str
    column: str
    parent: str
    shape: str = "column"


ID_REFS = (
    IdRef("situation_exercice", "professionnel_id", "professionnel"),
    IdRef("cercle_de_soin", "professionnel_id", "professionnel"),
    IdRef("document_sante", "auteur_prof_id", "professionnel"),
    IdRef("msg_message", "sender_pro_id", "professionnel"),
    IdRef("analyse_resultat", "prescripteur_id", "professionnel"),
    IdRef("alerte", "cible_pro_id", "professionnel"),
    IdRef("rendez_vous", "professionnel_ids", "professionnel", "array"),
    IdRef("msg_message", "pro_id", "professionnel", "recipient"),
    IdRef("cercle_de_soin", "patient_id", "patient"),
    IdRef("document_sante", "patient_id", "patient"),
    IdRef("analyse_resultat", "patient_id", "patient"),
    IdRef("rendez_vous", "patient_ids", "patient", "array"),
    IdRef("msg_message", "sender_patient_id", "patient"),
    IdRef("msg_message", "patient_id", "patient", "recipient"),
    IdRef("situation_exercice", "structure_id", "etablissement"),
    IdRef("rendez_vous", "structure_id", "etablissement"),
    IdRef("document_sante", "auteur_struct_id", "etablissement"),
    IdRef("analyse_resultat", "laboratoire_id", "etablissement"),
    IdRef("alerte", "cible_struct_id", "etablissement"),
    IdRef("cercle_de_soin", "pathologie_id", "pathologie"),
)

# Business keys that must be unique (a key with a NULL part never collides).
UNIQUE_KEYS = (
    ("etablissement", ("type_identifiant_code", "identifiant")),
    ("professionnel", ("rpps",)),
    ("patient", ("ins",)),
    ("cercle_de_soin", ("patient_id", "professionnel_id", "pathologie_id", "role_code",
                        "date_debut")),
)

# Allowed values of the enumerated columns, compared as exact text.
SENDER_ROLES = ("professionnel", "patient", "secretaire")
RECIPIENT_ROLES = ("professionnel", "patient")
ALERT_TYPES = ("ANALYSE_RESULTAT",)


# ---------------------------------------------------------------------------
# The model: 26 tables, their load order and their delete actions.
# ---------------------------------------------------------------------------

MODEL_TABLES = (
    *CODE_LISTS, VALUE_SET,
    "entite_juridique", "structure", "professionnel", "patient", "pathologie",
    "situation_exercice", "cercle_de_soin", "rendez_vous", "rdv_patient",
    "rdv_professionnel", "document", "msg_thread", "message", "message_destinataire",
    "analyse_resultat", "alerte",
)

# Schema of each model table.
MODEL_SCHEMAS: dict[str, T.StructType] = {
    **{liste: _struct("code:string", "libelle:string") for liste in CODE_LISTS},
    VALUE_SET: _struct("code:string"),
    "entite_juridique": _struct("id:long", "siret:string", "raison_sociale:string",
                                "type_code:string"),
    "structure": T.StructType(EXTRACT_SCHEMAS["etablissement"].fields[:5]),
    "rendez_vous": T.StructType(EXTRACT_SCHEMAS["rendez_vous"].fields[:7]),
    "rdv_patient": _struct("rdv_id:long", "patient_id:long"),
    "rdv_professionnel": _struct("rdv_id:long", "professionnel_id:long"),
    "document": EXTRACT_SCHEMAS["document_sante"],
    "msg_thread": _struct("id:long", "sujet:string", "created_at:timestamp"),
    "message": _struct("id:long", "thread_id:long", "sender_role:string", "sender_pro_id:long",
                       "sender_patient_id:long", "contenu:string", "created_at:timestamp"),
    "message_destinataire": _struct("id:long", "message_id:long", "role:string", "pro_id:long",
                                    "patient_id:long", "lu:boolean"),
    **{name: EXTRACT_SCHEMAS[name] for name in (
        "professionnel", "patient", "pathologie", "situation_exercice", "cercle_de_soin",
        "analyse_resultat", "alerte")},
}


@dataclass(frozen=True)
class Edge:
    """A foreign key of the model with its delete action.

    ``columns`` lists the child columns cleared by ``set_null``; it defaults
    to the referencing column alone.
    """

    child: str
    column: str
    parent: str
    action: str  # "cascade" or "set_null"
    columns: tuple[str, ...] = ()

    @property
    def cleared(self) -> tuple[str, ...]:
        return self.columns or (self.column,)


# Foreign keys between model tables that carry a delete action.
EDGES = (
    Edge("structure", "entite_juridique_id", "entite_juridique", "set_null",
         ("entite_juridique_id", "ej_siret", "ej_raison_sociale", "ej_type_code")),
    Edge("situation_exercice", "structure_id", "structure", "cascade"),
    Edge("alerte", "cible_struct_id", "structure", "cascade"),
    Edge("rendez_vous", "structure_id", "structure", "set_null"),
    Edge("document", "auteur_struct_id", "structure", "set_null"),
    Edge("analyse_resultat", "laboratoire_id", "structure", "set_null"),
    Edge("situation_exercice", "professionnel_id", "professionnel", "cascade"),
    Edge("cercle_de_soin", "professionnel_id", "professionnel", "cascade"),
    Edge("rdv_professionnel", "professionnel_id", "professionnel", "cascade"),
    Edge("message_destinataire", "pro_id", "professionnel", "cascade"),
    Edge("alerte", "cible_pro_id", "professionnel", "cascade"),
    Edge("document", "auteur_prof_id", "professionnel", "set_null"),
    Edge("message", "sender_pro_id", "professionnel", "set_null"),
    Edge("analyse_resultat", "prescripteur_id", "professionnel", "set_null"),
    Edge("cercle_de_soin", "patient_id", "patient", "cascade"),
    Edge("rdv_patient", "patient_id", "patient", "cascade"),
    Edge("document", "patient_id", "patient", "cascade"),
    Edge("message_destinataire", "patient_id", "patient", "cascade"),
    Edge("analyse_resultat", "patient_id", "patient", "cascade"),
    Edge("message", "sender_patient_id", "patient", "set_null"),
    Edge("cercle_de_soin", "pathologie_id", "pathologie", "set_null"),
    Edge("rdv_patient", "rdv_id", "rendez_vous", "cascade"),
    Edge("rdv_professionnel", "rdv_id", "rendez_vous", "cascade"),
    Edge("message", "thread_id", "msg_thread", "cascade"),
    Edge("message_destinataire", "message_id", "message", "cascade"),
)

# Row identity of each model table: the column reported as row_id and the
# full key used to remove a row (bridges have a two-column key).
ROW_ID = {"rdv_patient": "rdv_id", "rdv_professionnel": "rdv_id"}
ROW_KEY = {"rdv_patient": ("rdv_id", "patient_id"),
           "rdv_professionnel": ("rdv_id", "professionnel_id")}


def row_id_column(table: str) -> str:
    return ROW_ID.get(table, "id")


def row_key(table: str) -> tuple[str, ...]:
    return ROW_KEY.get(table, ("id",))


# Code columns of the model tables that point at a code list and block the
# deletion of a code still in use: (model table, column, code list).
CODE_USES = (
    ("structure", "type_identifiant_code", "tre_type_identifiant_structure"),
    ("structure", "ej_type_code", "tre_type_entite_juridique"),
    ("professionnel", "profession_code", "tre_profession"),
    ("professionnel", "diplome_code", "tre_diplome"),
    ("situation_exercice", "mode_exercice_code", "tre_mode_exercice"),
    ("cercle_de_soin", "role_code", "tre_role_cercle"),
    ("rendez_vous", "type_rdv_code", "tre_type_rdv"),
    ("document", "type_document_code", "tre_type_doc"),
    ("analyse_resultat", "type_analyse_code", "tre_type_analyse"),
)


# Defaults of the model for columns a writer omits (an explicit NULL stays NULL):
# "now" stands for the batch's fixed current time.
DEFAULTS = {
    "document": {"created_at": "now"},
    "msg_thread": {"created_at": "now"},
    "message": {"created_at": "now"},
    "message_destinataire": {"lu": False},
    "alerte": {"created_at": "now", "lu": False},
}
