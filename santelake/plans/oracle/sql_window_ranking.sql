WITH r AS (SELECT DISTINCT id, patient_id, date_resultat FROM analyse_resultat)
SELECT id, patient_id, date_resultat,
       rank() OVER (PARTITION BY patient_id ORDER BY date_resultat DESC NULLS LAST) AS rnk,
       dense_rank() OVER (PARTITION BY patient_id ORDER BY date_resultat DESC NULLS LAST) AS drnk,
       row_number() OVER (PARTITION BY patient_id ORDER BY date_resultat DESC NULLS LAST, id)
         AS rn
FROM r
