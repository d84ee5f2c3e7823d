SELECT cible_pro_id, count(DISTINCT id) FILTER (WHERE coalesce(lu, false) = false) AS n_unread,
       count(DISTINCT id) AS n_total
FROM alerte WHERE cible_pro_id IS NOT NULL GROUP BY cible_pro_id
