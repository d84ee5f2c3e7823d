WITH pats AS (SELECT id, unnest(patient_ids) AS patient_id,
                     (date_heure_debut AT TIME ZONE 'UTC')::DATE AS day FROM rendez_vous),
pros AS (SELECT id, unnest(professionnel_ids) AS professionnel_id FROM rendez_vous)
SELECT DISTINCT pats.id AS rdv_id, c.id AS cercle_id
FROM cercle_de_soin c
JOIN pats ON pats.patient_id = c.patient_id
JOIN pros ON pros.id = pats.id AND pros.professionnel_id = c.professionnel_id
WHERE pats.day >= c.date_debut AND (c.date_fin IS NULL OR pats.day <= c.date_fin)
