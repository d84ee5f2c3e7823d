WITH {loaded_model},
pats AS (SELECT id AS rdv_id, unnest(patient_ids) AS participant_id FROM rendez_vous
         WHERE id IN (SELECT id FROM appointments)),
pros AS (SELECT id AS rdv_id, unnest(professionnel_ids) AS participant_id FROM rendez_vous
         WHERE id IN (SELECT id FROM appointments))
SELECT DISTINCT rdv_id, 'patient' AS kind, participant_id FROM pats
WHERE participant_id IN (SELECT id FROM patients)
UNION ALL
SELECT DISTINCT rdv_id, 'professionnel' AS kind, participant_id FROM pros
WHERE participant_id IN (SELECT id FROM practitioners)
