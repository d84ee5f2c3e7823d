WITH cohort AS (SELECT id FROM etablissement WHERE entite_juridique_id IS NULL)
SELECT DISTINCT * FROM (
  SELECT 'structure' AS table_name, id AS row_id, id AS parent_id, 'delete' AS action
  FROM etablissement WHERE id IN (SELECT id FROM cohort)
  UNION ALL SELECT 'situation_exercice', id, structure_id, 'delete' FROM situation_exercice
  WHERE structure_id IN (SELECT id FROM cohort)
  UNION ALL SELECT 'alerte', id, cible_struct_id, 'delete' FROM alerte
  WHERE cible_struct_id IN (SELECT id FROM cohort)
  UNION ALL SELECT 'rendez_vous', id, structure_id, 'set_null' FROM rendez_vous
  WHERE structure_id IN (SELECT id FROM cohort)
  UNION ALL SELECT 'document', id, auteur_struct_id, 'set_null' FROM document_sante
  WHERE auteur_struct_id IN (SELECT id FROM cohort)
  UNION ALL SELECT 'analyse_resultat', id, laboratoire_id, 'set_null' FROM analyse_resultat
  WHERE laboratoire_id IN (SELECT id FROM cohort))
