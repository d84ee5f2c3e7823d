WITH a AS (
  SELECT structure_id, date_trunc('month', (date_heure_debut AT TIME ZONE 'UTC'))::DATE AS month,
         count(*) AS n
  FROM rendez_vous WHERE structure_id IS NOT NULL AND date_heure_debut IS NOT NULL
  GROUP BY ALL),
r AS (
  SELECT laboratoire_id AS structure_id, date_trunc('month', date_resultat)::DATE AS month,
         count(DISTINCT id) AS n
  FROM analyse_resultat WHERE laboratoire_id IS NOT NULL AND date_resultat IS NOT NULL
  GROUP BY ALL)
SELECT coalesce(a.structure_id, r.structure_id) AS structure_id, coalesce(a.month, r.month) AS month,
       coalesce(a.n, 0) AS n_appointments, coalesce(r.n, 0) AS n_results
FROM a FULL OUTER JOIN r ON a.structure_id = r.structure_id AND a.month = r.month
