WITH ids AS (SELECT id FROM etablissement UNION
             SELECT structure_id FROM rendez_vous WHERE structure_id IS NOT NULL)
SELECT ids.id AS structure_id, (SELECT min(nom) FROM etablissement e WHERE e.id = ids.id) AS nom,
       (SELECT count(*) FROM rendez_vous r WHERE r.structure_id = ids.id) AS n_rendez_vous
FROM ids
