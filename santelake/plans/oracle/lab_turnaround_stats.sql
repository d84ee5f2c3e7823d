WITH r AS (SELECT DISTINCT id, type_analyse_code, date_prelevement, date_resultat
           FROM analyse_resultat
           WHERE date_prelevement IS NOT NULL AND date_resultat IS NOT NULL)
SELECT type_analyse_code, count(*) AS n, avg(date_resultat - date_prelevement) AS mean_days,
       min(date_resultat - date_prelevement)::INT AS min_days,
       max(date_resultat - date_prelevement)::INT AS max_days
FROM r GROUP BY type_analyse_code
