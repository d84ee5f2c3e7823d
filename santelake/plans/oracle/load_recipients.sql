WITH {loaded_model},
elements AS (
  SELECT id AS message_id, unnest(destinataires) AS e,
         unnest(range(len(destinataires))) AS place
  FROM feed WHERE id IN (SELECT id FROM messages)),
candidates AS (
  SELECT message_id, place, e.id AS id, e.role AS role, e.pro_id AS pro_id,
         e.patient_id AS patient_id, e.lu AS lu
  FROM elements
  WHERE e.id IS NOT NULL
    AND CASE e.role
          WHEN 'professionnel' THEN e.patient_id IS NULL AND e.pro_id IN (SELECT id FROM practitioners)
          WHEN 'patient' THEN e.pro_id IS NULL AND e.patient_id IN (SELECT id FROM patients)
          ELSE false END),
one_per_id AS (
  SELECT * FROM candidates
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY message_id, place) = 1)
SELECT id, message_id, role, pro_id, patient_id, coalesce(lu, false) AS lu
FROM one_per_id
QUALIFY row_number() OVER (PARTITION BY message_id, role, coalesce(pro_id, patient_id)
                           ORDER BY id) = 1
