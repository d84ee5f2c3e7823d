SELECT * FROM cercle_de_soin
WHERE patient_id IN (SELECT id FROM patient
                     WHERE date_naissance >= DATE '1950-01-01'
                       AND date_naissance < DATE '1951-01-01')
