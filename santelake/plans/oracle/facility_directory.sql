WITH {loaded_model},
candidates AS (
  SELECT id, professionnel_id, structure_id, mode_exercice_code, date_debut, date_fin
  FROM situation_exercice
  WHERE id IS NOT NULL AND professionnel_id IS NOT NULL AND structure_id IS NOT NULL
    AND mode_exercice_code IS NOT NULL AND date_debut IS NOT NULL
    AND mode_exercice_code IN (SELECT code FROM nomenclature WHERE liste = 'tre_mode_exercice')
    AND (date_fin IS NULL OR date_fin >= date_debut)
    AND professionnel_id IN (SELECT id FROM practitioners)
    AND structure_id IN (SELECT id FROM facilities)),
periods AS (
  SELECT * FROM candidates
  QUALIFY date_fin IS NOT NULL
    OR row_number() OVER (PARTITION BY professionnel_id, structure_id, date_fin ORDER BY id) = 1)
SELECT s.id AS structure_id, s.nom AS structure_nom, any_value(e.raison_sociale) AS entite_nom,
       any_value((SELECT c.libelle FROM codes c
                  WHERE c.liste = 'tre_type_entite_juridique' AND c.code = e.type_code)) AS entite_type,
       p.profession_code,
       any_value((SELECT c.libelle FROM codes c
                  WHERE c.liste = 'tre_profession' AND c.code = p.profession_code)) AS profession_libelle,
       p.profession_code IN (SELECT code FROM codes WHERE liste = 'jdv_profession_autorisee') AS authorized,
       count(DISTINCT p.id) AS n_practitioners
FROM periods x
JOIN practitioners p ON p.id = x.professionnel_id
JOIN facilities s ON s.id = x.structure_id
LEFT JOIN entities e ON e.id = s.entite_juridique_id
WHERE DATE '2026-01-01' BETWEEN x.date_debut AND coalesce(x.date_fin, DATE '9999-01-01')
GROUP BY s.id, s.nom, p.profession_code
