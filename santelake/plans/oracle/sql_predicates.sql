SELECT id, nom, prenom, date_naissance, ins IS NOT NULL AS has_ins,
       CASE WHEN date_naissance < DATE '1955-01-01' THEN 'early' ELSE 'late' END AS half
FROM patient
WHERE date_naissance BETWEEN DATE '1950-01-01' AND DATE '1959-12-31'
  AND lower(substr(nom, 1, 1)) = 'b'
  AND prenom IN ('Hugo', 'Inès', 'Zoé', 'Chloé', 'Éric', 'Loïc')
