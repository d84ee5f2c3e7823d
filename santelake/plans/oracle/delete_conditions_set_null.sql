WITH cohort AS (SELECT id FROM pathologie WHERE starts_with(code, 'Z'))
SELECT DISTINCT * FROM (
  SELECT 'pathologie' AS table_name, id AS row_id, id AS parent_id, 'delete' AS action
  FROM pathologie WHERE id IN (SELECT id FROM cohort)
  UNION ALL SELECT 'cercle_de_soin', id, pathologie_id, 'set_null' FROM cercle_de_soin
  WHERE pathologie_id IN (SELECT id FROM cohort))
