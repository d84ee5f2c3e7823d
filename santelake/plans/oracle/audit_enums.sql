SELECT DISTINCT * FROM (
  SELECT 'msg_message' AS table_name, 'enum' AS rule, 'sender_role' AS column_name, id AS row_id
  FROM msg_message WHERE sender_role NOT IN ('professionnel', 'patient', 'secretaire')
  UNION ALL
  SELECT 'msg_message.destinataires', 'enum', 'role', e.id
  FROM (SELECT unnest(destinataires) AS e FROM msg_message)
  WHERE e.role NOT IN ('professionnel', 'patient')
  UNION ALL
  SELECT 'alerte', 'enum', 'type_code', id FROM alerte WHERE type_code <> 'ANALYSE_RESULTAT')
