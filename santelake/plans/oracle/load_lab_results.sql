WITH {loaded_model},
results AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM analyse_resultat
        WHERE id IS NOT NULL)
  WHERE rn = 1)
SELECT id, patient_id, prescripteur_id, laboratoire_id, type_analyse_code, date_prelevement,
       date_resultat, fichier_uri, resume_texte
FROM results
WHERE patient_id IS NOT NULL AND type_analyse_code IS NOT NULL AND date_resultat IS NOT NULL
  AND type_analyse_code IN (SELECT code FROM nomenclature WHERE liste = 'tre_type_analyse')
  AND patient_id IN (SELECT id FROM patients)
  AND (prescripteur_id IS NULL OR prescripteur_id IN (SELECT id FROM practitioners))
  AND (laboratoire_id IS NULL OR laboratoire_id IN (SELECT id FROM facilities))
