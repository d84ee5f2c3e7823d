WITH elements AS (
  SELECT message_id, e.id AS id, e.pro_id AS pro_id, e.patient_id AS patient_id
  FROM (SELECT id AS message_id, unnest(destinataires) AS e FROM msg_message)
  WHERE e.id IS NOT NULL),
pro_groups AS (
  SELECT message_id, pro_id FROM elements WHERE pro_id IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT id) >= 2),
pat_groups AS (
  SELECT message_id, patient_id FROM elements WHERE patient_id IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT id) >= 2),
open_groups AS (
  SELECT professionnel_id, structure_id FROM situation_exercice
  WHERE date_fin IS NULL AND professionnel_id IS NOT NULL AND structure_id IS NOT NULL
    AND id IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT id) >= 2)
SELECT DISTINCT * FROM (
  SELECT 'situation_exercice' AS table_name, 'unique_open_period' AS rule,
         'professionnel_id,structure_id' AS column_name, s.id AS row_id
  FROM situation_exercice s JOIN open_groups USING (professionnel_id, structure_id)
  WHERE s.date_fin IS NULL AND s.id IS NOT NULL
  UNION ALL
  SELECT 'msg_message.destinataires', 'unique_recipient', 'message_id,pro_id', e.id
  FROM elements e JOIN pro_groups USING (message_id, pro_id)
  UNION ALL
  SELECT 'msg_message.destinataires', 'unique_recipient', 'message_id,patient_id', e.id
  FROM elements e JOIN pat_groups USING (message_id, patient_id))
