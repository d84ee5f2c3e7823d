WITH {loaded_model},
candidates AS (
  SELECT id, professionnel_id, structure_id, mode_exercice_code, date_debut, date_fin
  FROM situation_exercice
  WHERE id IS NOT NULL AND professionnel_id IS NOT NULL AND structure_id IS NOT NULL
    AND mode_exercice_code IS NOT NULL AND date_debut IS NOT NULL
    AND mode_exercice_code IN (SELECT code FROM nomenclature WHERE liste = 'tre_mode_exercice')
    AND (date_fin IS NULL OR date_fin >= date_debut)
    AND professionnel_id IN (SELECT id FROM practitioners)
    AND structure_id IN (SELECT id FROM facilities))
SELECT * FROM candidates WHERE date_fin IS NOT NULL
UNION ALL
SELECT id, professionnel_id, structure_id, mode_exercice_code, date_debut, date_fin
FROM (SELECT *, row_number() OVER (PARTITION BY professionnel_id, structure_id ORDER BY id) AS rn
      FROM candidates WHERE date_fin IS NULL)
WHERE rn = 1
