WITH {loaded_model},
links AS (
  SELECT patient_id, professionnel_id, date_debut, coalesce(date_fin, DATE '9999-12-31') AS last_day
  FROM cercle_de_soin
  WHERE role_code IN (SELECT code FROM nomenclature WHERE liste = 'tre_role_cercle')
    AND (date_fin IS NULL OR date_fin >= date_debut)
    AND patient_id IN (SELECT id FROM patients)
    AND professionnel_id IN (SELECT id FROM practitioners)
    AND (pathologie_id IS NULL OR pathologie_id IN (SELECT id FROM conditions))
  -- One of several links with the same condition, role and start is loaded: the first.
  QUALIFY pathologie_id IS NULL OR row_number() OVER (
    PARTITION BY patient_id, professionnel_id, pathologie_id, role_code, date_debut ORDER BY id) = 1)
SELECT a.professionnel_id AS pro_a, b.professionnel_id AS pro_b,
       count(DISTINCT a.patient_id) AS n_patients, min(greatest(a.date_debut, b.date_debut)) AS since
FROM links a JOIN links b ON a.patient_id = b.patient_id AND a.professionnel_id < b.professionnel_id
  AND a.date_debut <= b.last_day AND b.date_debut <= a.last_day
GROUP BY ALL
