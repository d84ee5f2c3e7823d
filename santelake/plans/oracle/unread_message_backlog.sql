WITH e AS (
  SELECT id AS message_id, unnest(destinataires) AS d FROM msg_message),
p AS (
  SELECT d.pro_id AS pro_id, message_id, coalesce(d.lu, false) AS lu FROM e
  WHERE d.role = 'professionnel' AND d.pro_id IS NOT NULL)
SELECT pro_id, count(DISTINCT message_id) AS n_received,
       count(DISTINCT message_id) FILTER (WHERE NOT lu) AS n_unread
FROM p GROUP BY pro_id
