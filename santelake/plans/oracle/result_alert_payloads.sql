SELECT a.id AS resultat_id, a.prescripteur_id AS cible_pro_id, 'ANALYSE_RESULTAT' AS type_code,
       json_object('patient', p.nom, 'analyse', a.type_analyse_code)::VARCHAR AS payload_json
FROM analyse_resultat a JOIN patient p ON p.id = a.patient_id
WHERE a.prescripteur_id IS NOT NULL
