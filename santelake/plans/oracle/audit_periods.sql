SELECT DISTINCT * FROM (
  SELECT 'situation_exercice' AS table_name, 'period' AS rule, 'date_debut,date_fin' AS column_name,
         id AS row_id FROM situation_exercice WHERE date_fin < date_debut
  UNION ALL
  SELECT 'cercle_de_soin', 'period', 'date_debut,date_fin', id FROM cercle_de_soin
  WHERE date_fin < date_debut)
