SELECT 'nomenclature' AS table_name, count(*) AS row_count FROM nomenclature
UNION ALL SELECT 'etablissement', count(*) FROM etablissement
UNION ALL SELECT 'professionnel', count(*) FROM professionnel
UNION ALL SELECT 'situation_exercice', count(*) FROM situation_exercice
UNION ALL SELECT 'patient', count(*) FROM patient
UNION ALL SELECT 'pathologie', count(*) FROM pathologie
UNION ALL SELECT 'cercle_de_soin', count(*) FROM cercle_de_soin
UNION ALL SELECT 'rendez_vous', count(*) FROM rendez_vous
UNION ALL SELECT 'document_sante', count(*) FROM document_sante
UNION ALL SELECT 'msg_message', count(*) FROM msg_message
UNION ALL SELECT 'analyse_resultat', count(*) FROM analyse_resultat
UNION ALL SELECT 'alerte', count(*) FROM alerte
