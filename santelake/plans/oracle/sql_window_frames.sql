SELECT id, structure_id,
       lag(id) OVER w AS prev_id, lead(id) OVER w AS next_id,
       row_number() OVER w AS running_n,
       (SELECT count(*) FROM rendez_vous o
        WHERE o.structure_id = r.structure_id
          AND o.date_heure_debut BETWEEN r.date_heure_debut - INTERVAL 24 HOUR
                                     AND r.date_heure_debut) AS n_last_24h
FROM rendez_vous r
WHERE structure_id IS NOT NULL
WINDOW w AS (PARTITION BY structure_id ORDER BY date_heure_debut, id)
