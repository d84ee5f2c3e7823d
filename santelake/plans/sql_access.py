"""Read-only SQL over the extracts and views, and the SQL capability queries.

``read_only_sql`` accepts exactly one query (SELECT, or WITH ... SELECT),
registers the tables and views, and returns the lazy result.  The guard
prevents accidents (a statement that writes, a second statement, reflection
into the JVM, an external script, a file read by path); it is not a
security boundary.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from santelake.catalog import MODEL_SCHEMAS, MODEL_TABLES
from santelake.plans.views import register_views
from santelake.sources.store import TableStore


class NotReadOnly(ValueError):
    """The text is not a single read-only query."""


_TOKENS = re.compile(r"""
    (?P<comment>--[^\n]*|/\*.*?\*/)
  | (?P<string>'(?:[^'\\]|\\.|'')*'|"(?:[^"\\]|\\.|"")*")
  | (?P<quoted>`(?:[^`]|``)*`)
  | (?P<other>[^'"`\-/]+|[-/])
""", re.VERBOSE | re.DOTALL)

_FORBIDDEN_CALLS = ("reflect", "java_method", "try_reflect", "identifier", "read_files")
# A WITH clause may also precede a statement that writes; elsewhere such words are ordinary names.
_WRITES_AFTER_WITH = re.compile(
    r"\binsert\s+(?:into|overwrite)\b|\)\s*(?:delete\s+from|merge\s+into|update\s+\S+\s+set)\b")
_FILE_FORMATS = ("parquet", "json", "csv", "orc", "text", "avro", "binaryfile", "delta", "xml")


def _mask(text: str) -> tuple[str, int]:
    """The text without comments and with placeholders for literals, and where its last ';' is in ``text``.

    Backquoted identifiers become ``Q`` (or ``P`` when they look like a
    path), so the checks below see only the query's own words.
    """
    out = []
    pos, last = 0, -1
    while pos < len(text):
        match = _TOKENS.match(text, pos)
        if match is None:
            raise NotReadOnly("unterminated literal or comment")
        kind = match.lastgroup
        piece = match.group(kind)
        if kind == "comment":
            out.append(" ")
        elif kind == "string":
            out.append(" 'S' ")
        elif kind == "quoted":
            out.append(" `P` " if "/" in piece or ":" in piece else " Q ")
        else:
            out.append(piece)
            if ";" in piece:
                last = pos + piece.rindex(";")
        pos = match.end()
    return "".join(out), last


def check_read_only(text: str) -> str:
    """The query text, stripped of a final ';', if it is one read-only query."""
    if not text or not text.strip():
        raise NotReadOnly("empty query")
    masked, last = _mask(text)
    masked = masked.strip()
    if masked.endswith(";"):
        masked = masked[:-1].rstrip()
        text = text[:last]
    if ";" in masked:
        raise NotReadOnly("more than one statement")
    words = re.findall(r"[A-Za-z_][A-Za-z_0-9]*", masked.lower())
    if not words or words[0] not in ("select", "with") and not masked.startswith("("):
        raise NotReadOnly("only SELECT queries are allowed")
    lowered = masked.lower()
    for name in _FORBIDDEN_CALLS:
        if re.search(rf"\b{name}\s*\(", lowered):
            raise NotReadOnly(f"{name}() is not allowed")
    if re.search(r"\busing\s+'s'", lowered):
        raise NotReadOnly("external scripts are not allowed")
    if "`p`" in lowered or re.search(rf"\b({'|'.join(_FILE_FORMATS)})\s*\.\s*(`p`|q\b)", lowered):
        raise NotReadOnly("reading files by path is not allowed")
    if words[0] == "with" and _WRITES_AFTER_WITH.search(lowered):
        raise NotReadOnly("only SELECT may follow a WITH clause")
    return text


def _parse_as_query(spark: SparkSession, text: str) -> None:
    """Let Spark's own parser confirm the text is a query, where it is reachable."""
    jsession = getattr(spark, "_jsparkSession", None)
    if jsession is None:
        return
    try:
        parser = jsession.sessionState().sqlParser()
    except Exception:
        return
    try:
        parser.parseQuery(text)
    except Exception as error:
        raise NotReadOnly(f"not a single query: {str(error).splitlines()[0]}") from None


def read_only_sql(spark: SparkSession, db: Mapping[str, DataFrame], text: str) -> DataFrame:
    """Run one caller-supplied SELECT over the extracts and the five views."""
    query = check_read_only(text)
    _parse_as_query(spark, query)
    register_views(spark, db)
    return spark.sql(query)


def read_only_model_sql(store: TableStore, text: str) -> DataFrame:
    """Run one caller-supplied SELECT over the stored model tables.

    All 26 tables are registered as of one moment; one that was never written is
    empty.
    """
    query = check_read_only(text)
    _parse_as_query(store.spark, query)
    stored = store.snapshot(MODEL_TABLES)
    for name, schema in MODEL_SCHEMAS.items():
        table = stored[name] if name in stored else store.spark.createDataFrame([], schema)
        table.createOrReplaceTempView(name)
    return store.spark.sql(query)


FACILITY_DIRECTORY = """
WITH practising AS (
  SELECT e.structure_id, p.profession_code, count(DISTINCT p.id) AS n_practitioners
  FROM situation_exercice e JOIN professionnel p ON p.id = e.professionnel_id
  WHERE e.date_debut <= DATE'2026-01-01' AND (e.date_fin IS NULL OR e.date_fin >= DATE'2026-01-01')
  GROUP BY e.structure_id, p.profession_code)
SELECT s.id AS structure_id, s.nom AS structure_nom, j.raison_sociale AS entite_nom,
       t.libelle AS entite_type, n.profession_code, c.libelle AS profession_libelle,
       a.code IS NOT NULL AS authorized, n.n_practitioners
FROM practising n
JOIN structure s ON s.id = n.structure_id
LEFT JOIN entite_juridique j ON j.id = s.entite_juridique_id
LEFT JOIN tre_type_entite_juridique t ON t.code = j.type_code
LEFT JOIN tre_profession c ON c.code = n.profession_code
LEFT JOIN jdv_profession_autorisee a ON a.code = n.profession_code
"""


# ---------------------------------------------------------------------------
# SQL capability queries: each is one read-only query over the registered views.
# ---------------------------------------------------------------------------

_UTC_DAY = "date_from_unix_date(CAST(floor(unix_micros({0}) / 86400000000) AS INT))"

SQL_PREDICATES = """
SELECT id, nom, prenom, date_naissance,
       NOT (ins <=> NULL) AS has_ins,
       CASE WHEN date_naissance < DATE'1955-01-01' THEN 'early' ELSE 'late' END AS half
FROM patient
WHERE date_naissance BETWEEN DATE'1950-01-01' AND DATE'1959-12-31'
  AND nom ILIKE 'b%'
  AND prenom IN ('Hugo', 'Inès', 'Zoé', 'Chloé', 'Éric', 'Loïc')
"""

SQL_OUTER_JOINS = """
WITH counts AS (
  SELECT structure_id, count(*) AS n
  FROM rendez_vous WHERE structure_id IS NOT NULL GROUP BY structure_id)
SELECT coalesce(e.id, c.structure_id) AS structure_id, e.nom,
       coalesce(c.n, 0) AS n_rendez_vous
FROM etablissement e FULL OUTER JOIN counts c ON e.id = c.structure_id
"""

# Each appointment is flattened into its (patient, practitioner) participant
# pairs, so the join onto care links is an equi-join on both ids.
SQL_RANGE_JOIN = f"""
WITH pairs AS (
  SELECT r.id AS rdv_id, p AS patient_id, q AS professionnel_id,
         {_UTC_DAY.format("r.date_heure_debut")} AS day
  FROM rendez_vous r
  LATERAL VIEW explode(array_distinct(r.patient_ids)) pp AS p
  LATERAL VIEW explode(array_distinct(r.professionnel_ids)) qq AS q)
SELECT DISTINCT pairs.rdv_id, c.id AS cercle_id
FROM pairs JOIN cercle_de_soin c
  ON c.patient_id = pairs.patient_id AND c.professionnel_id = pairs.professionnel_id
 AND pairs.day >= c.date_debut AND (c.date_fin IS NULL OR pairs.day <= c.date_fin)
"""

SQL_SUBQUERIES = """
SELECT p.id, p.nom FROM patient p
WHERE NOT EXISTS (SELECT 1 FROM analyse_resultat a WHERE a.patient_id = p.id)
"""

# As-of lookup: each prescriber's distinct result days (bounded by the
# calendar, not by the row count) are gathered once, then each alert takes
# the latest day up to its own.
SQL_LATERAL = f"""
WITH days AS (
  SELECT prescripteur_id, array_sort(collect_set(date_resultat)) AS days
  FROM analyse_resultat
  WHERE prescripteur_id IS NOT NULL AND date_resultat IS NOT NULL
  GROUP BY prescripteur_id)
SELECT a.id AS alert_id, a.cible_pro_id,
       array_max(filter(d.days, x -> x <= {_UTC_DAY.format("a.created_at")})) AS last_result_date
FROM alerte a LEFT JOIN days d ON d.prescripteur_id = a.cible_pro_id
WHERE a.cible_pro_id IS NOT NULL
"""

SQL_AGGREGATES = """
SELECT professionnel_id, count(*) AS n_links,
       count(*) FILTER (WHERE date_fin IS NULL) AS n_open,
       count(DISTINCT patient_id) AS n_patients
FROM cercle_de_soin
GROUP BY professionnel_id
HAVING count(*) >= 5
"""

SQL_GROUPING_SETS = """
SELECT structure_id, type_rdv_code,
       CAST(grouping(structure_id) + grouping(type_rdv_code) AS INT) AS level,
       count(*) AS n
FROM rendez_vous
GROUP BY ROLLUP (structure_id, type_rdv_code)
"""

# Ranks come from per-(patient, day) counts, which the calendar bounds per
# patient, so a patient with a huge history still ranks in small windows.
# Rows tied on one day are numbered inside fixed-width blocks of ids (at most
# 65,536 rows each, ids being unique) and shifted by the earlier blocks' counts.
SQL_WINDOW_RANKING = """
WITH results AS (
  SELECT DISTINCT id, patient_id, date_resultat FROM analyse_resultat),
days AS (
  SELECT patient_id, date_resultat, count(*) AS n FROM results GROUP BY patient_id, date_resultat),
ranked_days AS (
  SELECT patient_id, date_resultat,
         coalesce(sum(n) OVER (PARTITION BY patient_id ORDER BY date_resultat DESC NULLS LAST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
         row_number() OVER (PARTITION BY patient_id ORDER BY date_resultat DESC NULLS LAST) AS drnk
  FROM days),
blocked AS (
  SELECT id, patient_id, date_resultat, floor(id / 65536) AS blk FROM results),
in_block AS (
  SELECT id, patient_id, date_resultat, blk,
         row_number() OVER (PARTITION BY patient_id, date_resultat, blk ORDER BY id) AS k
  FROM blocked),
blocks AS (
  SELECT patient_id, date_resultat, blk, count(*) AS n FROM blocked GROUP BY ALL),
block_offsets AS (
  SELECT patient_id, date_resultat, blk,
         coalesce(sum(n) OVER (PARTITION BY patient_id, date_resultat ORDER BY blk
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before_blk
  FROM blocks)
SELECT r.id, r.patient_id, r.date_resultat,
       CAST(d.before + 1 AS INT) AS rnk,
       CAST(d.drnk AS INT) AS drnk,
       CAST(d.before + o.before_blk + r.k AS INT) AS rn
FROM in_block r
JOIN ranked_days d
  ON r.patient_id <=> d.patient_id AND r.date_resultat <=> d.date_resultat
JOIN block_offsets o
  ON r.patient_id <=> o.patient_id AND r.date_resultat <=> o.date_resultat AND r.blk = o.blk
"""

# Windows run per (facility, UTC day), never per facility, so a facility with
# a huge agenda is spread over many tasks.  Positions add the counts of the
# days before; neighbours across a day edge come from the per-day first and
# last ids; and every row is copied into the next day's window as context,
# so a 24-hour frame always finds the rows of the day before.
SQL_WINDOW_FRAMES = f"""
WITH r AS (
  SELECT id, structure_id, date_heure_debut AS t, {_UTC_DAY.format("date_heure_debut")} AS day
  FROM rendez_vous WHERE structure_id IS NOT NULL),
in_day AS (
  SELECT id, structure_id, day,
         lag(id) OVER d AS prev_in_day, lead(id) OVER d AS next_in_day,
         row_number() OVER d AS rn_in_day
  FROM r
  WINDOW d AS (PARTITION BY structure_id, day ORDER BY t, id)),
days AS (
  SELECT structure_id, day, count(*) AS n,
         min_by(id, struct(t, id)) AS first_id, max_by(id, struct(t, id)) AS last_id
  FROM r GROUP BY structure_id, day),
day_offsets AS (
  SELECT structure_id, day,
         coalesce(sum(n) OVER (PARTITION BY structure_id ORDER BY day
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
         lag(last_id) OVER (PARTITION BY structure_id ORDER BY day) AS prev_day_last,
         lead(first_id) OVER (PARTITION BY structure_id ORDER BY day) AS next_day_first
  FROM days),
spread AS (
  SELECT id, structure_id, day AS bucket, t, true AS own FROM r
  UNION ALL
  SELECT id, structure_id, date_add(day, 1) AS bucket, t, false AS own FROM r),
trailing AS (
  SELECT id, own,
         count(*) OVER (PARTITION BY structure_id, bucket ORDER BY t
                        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW) AS n_last_24h
  FROM spread)
SELECT i.id, i.structure_id,
       coalesce(i.prev_in_day, o.prev_day_last) AS prev_id,
       coalesce(i.next_in_day, o.next_day_first) AS next_id,
       CAST(o.before + i.rn_in_day AS INT) AS running_n,
       c.n_last_24h
FROM in_day i
JOIN day_offsets o ON o.structure_id = i.structure_id AND o.day = i.day
JOIN (SELECT id, n_last_24h FROM trailing WHERE own) c ON c.id = i.id
"""

# The page is a bounded top-k (offset + size rows); positions are numbered
# inside the page only.
SQL_SORT_PAGE = """
WITH page AS (
  SELECT id, nom, date_naissance FROM patient
  ORDER BY date_naissance ASC NULLS LAST, nom ASC NULLS LAST, id ASC
  LIMIT 50 OFFSET 100)
SELECT CAST(100 + row_number() OVER (ORDER BY date_naissance ASC NULLS LAST,
                                              nom ASC NULLS LAST, id ASC) AS BIGINT) AS position,
       id, nom, date_naissance
FROM page
"""

SQL_SET_OPS = """
WITH d AS (SELECT patient_id FROM document_sante WHERE patient_id IS NOT NULL),
     r AS (SELECT patient_id FROM analyse_resultat WHERE patient_id IS NOT NULL)
SELECT patient_id, 'both' AS category
FROM (SELECT patient_id FROM d INTERSECT SELECT patient_id FROM r)
UNION ALL
SELECT patient_id, 'documents_only' AS category
FROM (SELECT patient_id FROM d EXCEPT SELECT patient_id FROM r)
UNION ALL
SELECT patient_id, 'results_only' AS category
FROM (SELECT patient_id FROM r EXCEPT SELECT patient_id FROM d)
"""

SQL_SCALARS = """
SELECT id,
       CASE WHEN nom IS NULL THEN prenom ELSE concat(upper(trim(nom)), ' ', prenom) END
         AS display_name,
       trunc(date_naissance, 'MM') AS birth_month,
       CAST(2026 - year(date_naissance)
            - CASE WHEN month(date_naissance) * 100 + day(date_naissance) > 101 THEN 1 ELSE 0 END
            AS INT) AS age
FROM patient
"""

SQL_QUERIES = {
    "sql_predicates": SQL_PREDICATES,
    "sql_outer_joins": SQL_OUTER_JOINS,
    "sql_range_join": SQL_RANGE_JOIN,
    "sql_subqueries": SQL_SUBQUERIES,
    "sql_lateral": SQL_LATERAL,
    "sql_aggregates": SQL_AGGREGATES,
    "sql_grouping_sets": SQL_GROUPING_SETS,
    "sql_window_ranking": SQL_WINDOW_RANKING,
    "sql_window_frames": SQL_WINDOW_FRAMES,
    "sql_sort_page": SQL_SORT_PAGE,
    "sql_set_ops": SQL_SET_OPS,
    "sql_scalars": SQL_SCALARS,
}
