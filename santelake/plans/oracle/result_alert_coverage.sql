WITH named AS (
  SELECT DISTINCT CAST(json_extract(payload_json, '$.resultat_id') AS BIGINT) AS id
  FROM alerte
  WHERE json_valid(payload_json) AND json_type(payload_json) = 'OBJECT'
    AND json_type(payload_json, '$.resultat_id') IN ('BIGINT', 'UBIGINT')),
results AS (SELECT DISTINCT id, type_analyse_code FROM analyse_resultat WHERE id IS NOT NULL)
SELECT type_analyse_code, count(*) AS n_results,
       count(*) FILTER (WHERE id IN (SELECT id FROM named)) AS n_alerted
FROM results GROUP BY type_analyse_code
