SELECT professionnel_id, count(*) AS n_links, count(*) FILTER (WHERE date_fin IS NULL) AS n_open,
       count(DISTINCT patient_id) AS n_patients
FROM cercle_de_soin GROUP BY professionnel_id HAVING count(*) >= 5
