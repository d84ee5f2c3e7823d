SELECT structure_id, type_rdv_code, 0 AS level, count(*) AS n FROM rendez_vous GROUP BY ALL
UNION ALL
SELECT structure_id, NULL, 1, count(*) FROM rendez_vous GROUP BY structure_id
UNION ALL
SELECT NULL, NULL, 2, count(*) FROM rendez_vous
