WITH d AS (SELECT DISTINCT patient_id FROM document_sante WHERE patient_id IS NOT NULL),
r AS (SELECT DISTINCT patient_id FROM analyse_resultat WHERE patient_id IS NOT NULL)
SELECT coalesce(d.patient_id, r.patient_id) AS patient_id,
       CASE WHEN d.patient_id IS NOT NULL AND r.patient_id IS NOT NULL THEN 'both'
            WHEN d.patient_id IS NOT NULL THEN 'documents_only' ELSE 'results_only' END
         AS category
FROM d FULL OUTER JOIN r ON d.patient_id = r.patient_id
