WITH long_lines AS (
  UNPIVOT (SELECT * FROM extrait_texte) ON COLUMNS(* EXCLUDE (ligne, extrait))
  INTO NAME column_name VALUE value),
typed AS (
  SELECT *, CASE
      WHEN column_name = 'payload_json' THEN 'json'
      WHEN column_name = 'lu' THEN 'boolean'
      WHEN column_name IN ('date_heure_debut', 'date_heure_fin', 'created_at') THEN 'timestamp'
      WHEN column_name LIKE 'date_%' THEN 'date'
      WHEN column_name = 'id' OR column_name LIKE '%_id' THEN 'bigint' END AS kind
  FROM long_lines)
SELECT extrait AS table_name, ligne, column_name, value FROM typed
WHERE CASE kind
    WHEN 'json' THEN NOT json_valid(value)
    WHEN 'boolean' THEN value NOT IN ('true', 'false')
    WHEN 'bigint' THEN NOT regexp_full_match(value, '-?[0-9]+') OR try_cast(value AS BIGINT) IS NULL
    WHEN 'date' THEN NOT regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      OR value < '0001' OR try_cast(value AS DATE) IS NULL
    WHEN 'timestamp' THEN NOT regexp_full_match(value,
        '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}(\.[0-9]{1,6})?Z')
      OR value < '0001' OR try_cast(value[:10] AS DATE) IS NULL
    ELSE false END
