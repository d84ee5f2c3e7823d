WITH pats AS (SELECT id, unnest(patient_ids) AS patient_id,
                     (date_heure_debut AT TIME ZONE 'UTC')::DATE AS day FROM rendez_vous),
pros AS (SELECT id, unnest(professionnel_ids) AS professionnel_id FROM rendez_vous)
SELECT c.id AS cercle_id, c.patient_id, c.professionnel_id, c.role_code, c.date_debut
FROM cercle_de_soin c
WHERE c.date_fin IS NULL
  AND NOT EXISTS (
    SELECT 1 FROM pats JOIN pros ON pros.id = pats.id
    WHERE pats.patient_id = c.patient_id AND pros.professionnel_id = c.professionnel_id
      AND pats.day >= c.date_debut)
