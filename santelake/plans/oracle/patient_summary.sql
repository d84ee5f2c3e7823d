WITH links AS (SELECT patient_id, count(*) AS n FROM cercle_de_soin GROUP BY patient_id),
rdv AS (SELECT p AS patient_id, count(DISTINCT id) AS n
        FROM (SELECT id, unnest(patient_ids) AS p FROM rendez_vous) GROUP BY p),
docs AS (SELECT patient_id, count(*) AS n FROM document_sante GROUP BY patient_id),
res AS (SELECT patient_id, count(DISTINCT id) AS n, max(date_resultat) AS last_date
        FROM analyse_resultat GROUP BY patient_id)
SELECT p.id AS patient_id, coalesce(l.n, 0) AS n_care_links, coalesce(r.n, 0) AS n_appointments,
       coalesce(d.n, 0) AS n_documents, coalesce(x.n, 0) AS n_results,
       x.last_date AS last_result_date
FROM (SELECT DISTINCT id FROM patient) p
LEFT JOIN links l ON l.patient_id = p.id
LEFT JOIN rdv r ON r.patient_id = p.id
LEFT JOIN docs d ON d.patient_id = p.id
LEFT JOIN res x ON x.patient_id = p.id
