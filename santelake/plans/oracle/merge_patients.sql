WITH numbered AS (
  SELECT id, replace(ins, ' ', '') AS number FROM patient WHERE replace(ins, ' ', '') <> ''),
merged AS (
  SELECT id AS old_id, first_id AS new_id
  FROM (SELECT id, min(id) OVER (PARTITION BY number) AS first_id FROM numbered)
  WHERE id <> first_id),
refs AS (
  SELECT 'cercle_de_soin' AS table_name, id AS row_id, patient_id FROM cercle_de_soin
  UNION SELECT 'document', id, patient_id FROM document_sante
  UNION SELECT 'analyse_resultat', id, patient_id FROM analyse_resultat
  UNION SELECT 'message', id, sender_patient_id FROM msg_message
  UNION SELECT 'message_destinataire', e.id, e.patient_id
  FROM (SELECT unnest(destinataires) AS e FROM msg_message)
  UNION SELECT 'rdv_patient', id, unnest(patient_ids) FROM rendez_vous)
SELECT 'patient' AS table_name, old_id AS row_id, old_id, new_id, 'merge' AS action FROM merged
UNION ALL
SELECT table_name, row_id, old_id, new_id, 'repoint' FROM refs JOIN merged ON patient_id = old_id
