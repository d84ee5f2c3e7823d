SELECT laboratoire_id, date_resultat, count(DISTINCT id) AS n_results
FROM analyse_resultat WHERE laboratoire_id IS NOT NULL AND date_resultat IS NOT NULL
GROUP BY ALL
