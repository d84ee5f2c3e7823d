WITH {loaded_model},
candidates AS (
  SELECT id, patient_id, professionnel_id, pathologie_id, role_code, date_debut, date_fin
  FROM cercle_de_soin
  WHERE id IS NOT NULL AND patient_id IS NOT NULL AND professionnel_id IS NOT NULL
    AND role_code IS NOT NULL AND date_debut IS NOT NULL
    AND role_code IN (SELECT code FROM nomenclature WHERE liste = 'tre_role_cercle')
    AND (date_fin IS NULL OR date_fin >= date_debut)
    AND patient_id IN (SELECT id FROM patients)
    AND professionnel_id IN (SELECT id FROM practitioners)
    AND (pathologie_id IS NULL OR pathologie_id IN (SELECT id FROM conditions)))
SELECT * FROM candidates WHERE pathologie_id IS NULL
UNION ALL
SELECT id, patient_id, professionnel_id, pathologie_id, role_code, date_debut, date_fin
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id, professionnel_id, pathologie_id,
                                                role_code, date_debut ORDER BY id) AS rn
      FROM candidates WHERE pathologie_id IS NOT NULL)
WHERE rn = 1
