SELECT id, nom FROM patient p
WHERE NOT EXISTS (SELECT 1 FROM analyse_resultat a WHERE a.patient_id = p.id)
