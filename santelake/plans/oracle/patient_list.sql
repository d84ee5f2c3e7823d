SELECT id, nom, prenom, date_naissance FROM patient ORDER BY id LIMIT 20
