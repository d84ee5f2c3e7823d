WITH {loaded_model}
SELECT thread_id AS id, thread_sujet AS sujet, thread_created_at AS created_at
FROM (SELECT *, row_number() OVER (PARTITION BY thread_id ORDER BY id) AS rn
      FROM feed WHERE id IN (SELECT id FROM messages))
WHERE rn = 1
