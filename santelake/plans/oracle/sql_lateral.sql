SELECT a.id AS alert_id, a.cible_pro_id,
       (SELECT max(r.date_resultat) FROM analyse_resultat r
        WHERE r.prescripteur_id = a.cible_pro_id
          AND r.date_resultat <= (a.created_at AT TIME ZONE 'UTC')::DATE) AS last_result_date
FROM alerte a WHERE a.cible_pro_id IS NOT NULL
