SELECT thread_id, count(DISTINCT id) AS n_messages, min(created_at) AS first_at,
       max(created_at) AS last_at, count(DISTINCT sender_pro_id) AS n_pro_senders,
       count(DISTINCT sender_patient_id) AS n_patient_senders
FROM msg_message GROUP BY thread_id
