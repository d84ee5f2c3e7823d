WITH cohort AS (SELECT id FROM patient WHERE date_naissance < DATE '1950-01-01')
SELECT DISTINCT * FROM (
  SELECT 'patient' AS table_name, id AS row_id, id AS parent_id, 'delete' AS action
  FROM patient WHERE id IN (SELECT id FROM cohort)
  UNION ALL SELECT 'cercle_de_soin', id, patient_id, 'delete' FROM cercle_de_soin
  WHERE patient_id IN (SELECT id FROM cohort)
  UNION ALL SELECT 'rdv_patient', id, p, 'delete'
  FROM (SELECT id, unnest(patient_ids) AS p FROM rendez_vous) WHERE p IN (SELECT id FROM cohort)
  UNION ALL SELECT 'document', id, patient_id, 'delete' FROM document_sante
  WHERE patient_id IN (SELECT id FROM cohort)
  UNION ALL SELECT 'message_destinataire', e.id, e.patient_id, 'delete'
  FROM (SELECT unnest(destinataires) AS e FROM msg_message)
  WHERE e.patient_id IN (SELECT id FROM cohort)
  UNION ALL SELECT 'analyse_resultat', id, patient_id, 'delete' FROM analyse_resultat
  WHERE patient_id IN (SELECT id FROM cohort)
  UNION ALL SELECT 'message', id, sender_patient_id, 'set_null' FROM msg_message
  WHERE sender_patient_id IN (SELECT id FROM cohort))
