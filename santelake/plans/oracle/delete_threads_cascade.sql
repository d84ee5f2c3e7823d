WITH cohort AS (SELECT DISTINCT thread_id AS id FROM msg_message
                WHERE thread_created_at < TIMESTAMPTZ '2020-01-01 00:00:00+00')
SELECT DISTINCT * FROM (
  SELECT 'msg_thread' AS table_name, id AS row_id, id AS parent_id, 'delete' AS action FROM cohort
  UNION ALL SELECT 'message', id, thread_id, 'delete' FROM msg_message
  WHERE thread_id IN (SELECT id FROM cohort)
  UNION ALL SELECT 'message_destinataire', e.id, thread_id, 'delete'
  FROM (SELECT thread_id, unnest(destinataires) AS e FROM msg_message)
  WHERE thread_id IN (SELECT id FROM cohort))
