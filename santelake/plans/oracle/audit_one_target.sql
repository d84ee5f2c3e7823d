SELECT DISTINCT 'msg_message.destinataires' AS table_name, 'one_target' AS rule,
       'role,pro_id,patient_id' AS column_name, e.id AS row_id
FROM (SELECT unnest(destinataires) AS e FROM msg_message)
WHERE e.role IS NOT NULL
  AND NOT ((e.role = 'professionnel' AND e.pro_id IS NOT NULL AND e.patient_id IS NULL)
        OR (e.role = 'patient' AND e.patient_id IS NOT NULL AND e.pro_id IS NULL))
