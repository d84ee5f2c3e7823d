"""santelake: a PySpark engine for healthcare-coordination data.

The library loads raw extracts (code lists, facilities, practitioners,
patients, care teams, appointments, documents, messages, lab results and
alerts) into a validated model, audits them against the model's integrity
rules, serves enriched views and cohort lookups, propagates deletes and
answers read-only SQL.  Every operator takes and returns DataFrames and is
planned by Catalyst; only the store and the exports touch storage.
"""

__version__ = "0.1.0"
