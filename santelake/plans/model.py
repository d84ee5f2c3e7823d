"""The chain of loaders over one set of extracts, each step computed lazily once."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame

from santelake.operators.validate import Loaded
from santelake.plans import loaders as L


class ModelChain:
    """Loaders wired parents-first over the extracts in ``db``.

    Each property is a ``Loaded``; children reuse the parents' lazy plans,
    so one query reads each extract once per use and Spark reuses identical
    exchanges.
    """

    def __init__(self, db: Mapping[str, DataFrame]):
        self.db = db

    @cached_property
    def codes(self) -> Loaded:
        return L.load_code_lists(self.db["nomenclature"])

    @cached_property
    def known_codes(self) -> DataFrame:
        return L.known_codes(self.db["nomenclature"])

    @cached_property
    def entities(self) -> Loaded:
        return L.load_legal_entities(self.db["etablissement"], self.known_codes)

    @cached_property
    def facilities(self) -> Loaded:
        return L.load_facilities(self.db["etablissement"], self.known_codes, self.entities.rows)

    @cached_property
    def practitioners(self) -> Loaded:
        return L.load_practitioners(self.db["professionnel"], self.known_codes)

    @cached_property
    def patients(self) -> Loaded:
        return L.load_patients(self.db["patient"])

    @cached_property
    def conditions(self) -> Loaded:
        return L.load_conditions(self.db["pathologie"])

    @cached_property
    def periods(self) -> Loaded:
        return L.load_practice_periods(self.db["situation_exercice"], self.known_codes,
                                       self.practitioners.rows, self.facilities.rows)

    @cached_property
    def care_teams(self) -> Loaded:
        return L.load_care_teams(self.db["cercle_de_soin"], self.known_codes,
                                 self.patients.rows, self.practitioners.rows,
                                 self.conditions.rows)

    @cached_property
    def appointments(self) -> Loaded:
        return L.load_appointments(self.db["rendez_vous"], self.known_codes,
                                   self.facilities.rows)

    @cached_property
    def participants(self) -> Loaded:
        return L.load_appointment_participants(self.db["rendez_vous"], self.appointments.rows,
                                               self.patients.rows, self.practitioners.rows)

    @cached_property
    def documents(self) -> Loaded:
        return L.load_documents(self.db["document_sante"], self.known_codes, self.patients.rows,
                                self.practitioners.rows, self.facilities.rows)

    @cached_property
    def messages(self) -> Loaded:
        return L.load_messages(self.db["msg_message"], self.practitioners.rows,
                               self.patients.rows)

    @cached_property
    def threads(self) -> Loaded:
        return L.load_threads(self.db["msg_message"], self.messages.rows)

    @cached_property
    def recipients(self) -> Loaded:
        return L.load_recipients(self.db["msg_message"], self.messages.rows,
                                 self.practitioners.rows, self.patients.rows)

    @cached_property
    def lab_results(self) -> Loaded:
        return L.load_lab_results(self.db["analyse_resultat"], self.known_codes,
                                  self.patients.rows, self.practitioners.rows,
                                  self.facilities.rows)

    @cached_property
    def alerts(self) -> Loaded:
        return L.load_alerts(self.db["alerte"], self.practitioners.rows, self.facilities.rows)

