SELECT id AS old_id, 1000000000000000 + row_number() OVER (ORDER BY id) AS new_id FROM patient
