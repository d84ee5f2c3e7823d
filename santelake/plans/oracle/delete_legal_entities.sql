WITH cohort AS (SELECT DISTINCT entite_juridique_id AS id FROM etablissement
                WHERE ej_type_code = 'EJ_SEL' AND entite_juridique_id IS NOT NULL)
SELECT DISTINCT * FROM (
  SELECT 'entite_juridique' AS table_name, id AS row_id, id AS parent_id, 'delete' AS action
  FROM cohort
  UNION ALL SELECT 'structure', id, entite_juridique_id, 'set_null' FROM etablissement
  WHERE entite_juridique_id IN (SELECT id FROM cohort))
