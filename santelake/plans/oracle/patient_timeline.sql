WITH events AS (
  SELECT patient_id, 'care_link' AS kind, id AS event_id, date_debut::TIMESTAMP AT TIME ZONE 'UTC' AS event_at
  FROM cercle_de_soin
  UNION SELECT unnest(patient_ids), 'appointment', id, date_heure_debut FROM rendez_vous
  UNION SELECT patient_id, 'document', id, created_at FROM document_sante
  UNION SELECT sender_patient_id, 'message_sent', id, created_at FROM msg_message
  UNION SELECT d.patient_id, 'message_received', id, created_at
        FROM (SELECT id, created_at, unnest(destinataires) AS d FROM msg_message)
  UNION SELECT patient_id, 'result', id, date_resultat::TIMESTAMP AT TIME ZONE 'UTC' FROM analyse_resultat)
SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY event_at NULLS LAST, kind, event_id) AS position
FROM events WHERE patient_id IN (SELECT id FROM patient)
