SELECT DISTINCT * FROM (
SELECT 'etablissement' AS table_name, 'not_null' AS rule, 'id' AS column_name, id AS row_id FROM etablissement WHERE id IS NULL
UNION ALL
SELECT 'etablissement' AS table_name, 'not_null' AS rule, 'nom' AS column_name, id AS row_id FROM etablissement WHERE nom IS NULL
UNION ALL
SELECT 'etablissement' AS table_name, 'not_null' AS rule, 'type_identifiant_code' AS column_name, id AS row_id FROM etablissement WHERE type_identifiant_code IS NULL
UNION ALL
SELECT 'etablissement' AS table_name, 'not_null' AS rule, 'identifiant' AS column_name, id AS row_id FROM etablissement WHERE identifiant IS NULL
UNION ALL
SELECT 'professionnel' AS table_name, 'not_null' AS rule, 'id' AS column_name, id AS row_id FROM professionnel WHERE id IS NULL
UNION ALL
SELECT 'professionnel' AS table_name, 'not_null' AS rule, 'rpps' AS column_name, id AS row_id FROM professionnel WHERE rpps IS NULL
UNION ALL
SELECT 'professionnel' AS table_name, 'not_null' AS rule, 'nom' AS column_name, id AS row_id FROM professionnel WHERE nom IS NULL
UNION ALL
SELECT 'professionnel' AS table_name, 'not_null' AS rule, 'prenom' AS column_name, id AS row_id FROM professionnel WHERE prenom IS NULL
UNION ALL
SELECT 'professionnel' AS table_name, 'not_null' AS rule, 'profession_code' AS column_name, id AS row_id FROM professionnel WHERE profession_code IS NULL
UNION ALL
SELECT 'professionnel' AS table_name, 'not_null' AS rule, 'diplome_code' AS column_name, id AS row_id FROM professionnel WHERE diplome_code IS NULL
UNION ALL
SELECT 'situation_exercice' AS table_name, 'not_null' AS rule, 'id' AS column_name, id AS row_id FROM situation_exercice WHERE id IS NULL
UNION ALL
SELECT 'situation_exercice' AS table_name, 'not_null' AS rule, 'professionnel_id' AS column_name, id AS row_id FROM situation_exercice WHERE professionnel_id IS NULL
UNION ALL
SELECT 'situation_exercice' AS table_name, 'not_null' AS rule, 'structure_id' AS column_name, id AS row_id FROM situation_exercice WHERE structure_id IS NULL
UNION ALL
SELECT 'situation_exercice' AS table_name, 'not_null' AS rule, 'mode_exercice_code' AS column_name, id AS row_id FROM situation_exercice WHERE mode_exercice_code IS NULL
UNION ALL
SELECT 'situation_exercice' AS table_name, 'not_null' AS rule, 'date_debut' AS column_name, id AS row_id FROM situation_exercice WHERE date_debut IS NULL
UNION ALL
SELECT 'patient' AS table_name, 'not_null' AS rule, 'id' AS column_name, id AS row_id FROM patient WHERE id IS NULL
UNION ALL
SELECT 'patient' AS table_name, 'not_null' AS rule, 'nom' AS column_name, id AS row_id FROM patient WHERE nom IS NULL
UNION ALL
SELECT 'patient' AS table_name, 'not_null' AS rule, 'prenom' AS column_name, id AS row_id FROM patient WHERE prenom IS NULL
UNION ALL
SELECT 'pathologie' AS table_name, 'not_null' AS rule, 'id' AS column_name, id AS row_id FROM pathologie WHERE id IS NULL
UNION ALL
SELECT 'pathologie' AS table_name, 'not_null' AS rule, 'code' AS column_name, id AS row_id FROM pathologie WHERE code IS NULL
UNION ALL
SELECT 'pathologie' AS table_name, 'not_null' AS rule, 'libelle' AS column_name, id AS row_id FROM pathologie WHERE libelle IS NULL
UNION ALL
SELECT 'cercle_de_soin' AS table_name, 'not_null' AS rule, 'id' AS column_name, id AS row_id FROM cercle_de_soin WHERE id IS NULL
UNION ALL
SELECT 'cercle_de_soin' AS table_name, 'not_null' AS rule, 'patient_id' AS column_name, id AS row_id FROM cercle_de_soin WHERE patient_id IS NULL
UNION ALL
SELECT 'cercle_de_soin' AS table_name, 'not_null' AS rule, 'professionnel_id' AS column_name, id AS row_id FROM cercle_de_soin WHERE professionnel_id IS NULL
UNION ALL
SELECT 'cercle_de_soin' AS table_name, 'not_null' AS rule, 'role_code' AS column_name, id AS row_id FROM cercle_de_soin WHERE role_code IS NULL
UNION ALL
SELECT 'cercle_de_soin' AS table_name, 'not_null' AS rule, 'date_debut' AS column_name, id AS row_id FROM cercle_de_soin WHERE date_debut IS NULL
UNION ALL
SELECT 'rendez_vous' AS table_name, 'not_null' AS rule, 'id' AS column_name, id AS row_id FROM rendez_vous WHERE id IS NULL
UNION ALL
SELECT 'rendez_vous' AS table_name, 'not_null' AS rule, 'type_rdv_code' AS column_name, id AS row_id FROM rendez_vous WHERE type_rdv_code IS NULL
UNION ALL
SELECT 'rendez_vous' AS table_name, 'not_null' AS rule, 'date_heure_debut' AS column_name, id AS row_id FROM rendez_vous WHERE date_heure_debut IS NULL
UNION ALL
SELECT 'rendez_vous' AS table_name, 'not_null' AS rule, 'date_heure_fin' AS column_name, id AS row_id FROM rendez_vous WHERE date_heure_fin IS NULL
UNION ALL
SELECT 'rendez_vous' AS table_name, 'not_null' AS rule, 'patient_ids' AS column_name, id AS row_id FROM rendez_vous WHERE patient_ids IS NULL
UNION ALL
SELECT 'rendez_vous' AS table_name, 'not_null' AS rule, 'professionnel_ids' AS column_name, id AS row_id FROM rendez_vous WHERE professionnel_ids IS NULL
UNION ALL
SELECT 'document_sante' AS table_name, 'not_null' AS rule, 'id' AS column_name, id AS row_id FROM document_sante WHERE id IS NULL
UNION ALL
SELECT 'document_sante' AS table_name, 'not_null' AS rule, 'type_document_code' AS column_name, id AS row_id FROM document_sante WHERE type_document_code IS NULL
UNION ALL
SELECT 'document_sante' AS table_name, 'not_null' AS rule, 'uri' AS column_name, id AS row_id FROM document_sante WHERE uri IS NULL
UNION ALL
SELECT 'document_sante' AS table_name, 'not_null' AS rule, 'created_at' AS column_name, id AS row_id FROM document_sante WHERE created_at IS NULL
UNION ALL
SELECT 'msg_message' AS table_name, 'not_null' AS rule, 'id' AS column_name, id AS row_id FROM msg_message WHERE id IS NULL
UNION ALL
SELECT 'msg_message' AS table_name, 'not_null' AS rule, 'thread_id' AS column_name, id AS row_id FROM msg_message WHERE thread_id IS NULL
UNION ALL
SELECT 'msg_message' AS table_name, 'not_null' AS rule, 'thread_created_at' AS column_name, id AS row_id FROM msg_message WHERE thread_created_at IS NULL
UNION ALL
SELECT 'msg_message' AS table_name, 'not_null' AS rule, 'sender_role' AS column_name, id AS row_id FROM msg_message WHERE sender_role IS NULL
UNION ALL
SELECT 'msg_message' AS table_name, 'not_null' AS rule, 'contenu' AS column_name, id AS row_id FROM msg_message WHERE contenu IS NULL
UNION ALL
SELECT 'msg_message' AS table_name, 'not_null' AS rule, 'created_at' AS column_name, id AS row_id FROM msg_message WHERE created_at IS NULL
UNION ALL
SELECT 'msg_message' AS table_name, 'not_null' AS rule, 'destinataires' AS column_name, id AS row_id FROM msg_message WHERE destinataires IS NULL
UNION ALL
SELECT 'analyse_resultat' AS table_name, 'not_null' AS rule, 'id' AS column_name, id AS row_id FROM analyse_resultat WHERE id IS NULL
UNION ALL
SELECT 'analyse_resultat' AS table_name, 'not_null' AS rule, 'patient_id' AS column_name, id AS row_id FROM analyse_resultat WHERE patient_id IS NULL
UNION ALL
SELECT 'analyse_resultat' AS table_name, 'not_null' AS rule, 'type_analyse_code' AS column_name, id AS row_id FROM analyse_resultat WHERE type_analyse_code IS NULL
UNION ALL
SELECT 'analyse_resultat' AS table_name, 'not_null' AS rule, 'date_resultat' AS column_name, id AS row_id FROM analyse_resultat WHERE date_resultat IS NULL
UNION ALL
SELECT 'alerte' AS table_name, 'not_null' AS rule, 'id' AS column_name, id AS row_id FROM alerte WHERE id IS NULL
UNION ALL
SELECT 'alerte' AS table_name, 'not_null' AS rule, 'type_code' AS column_name, id AS row_id FROM alerte WHERE type_code IS NULL
UNION ALL
SELECT 'alerte' AS table_name, 'not_null' AS rule, 'payload_json' AS column_name, id AS row_id FROM alerte WHERE payload_json IS NULL
UNION ALL
SELECT 'alerte' AS table_name, 'not_null' AS rule, 'created_at' AS column_name, id AS row_id FROM alerte WHERE created_at IS NULL
UNION ALL
SELECT 'msg_message.destinataires', 'not_null', 'id', e.id FROM (SELECT unnest(destinataires) AS e FROM msg_message) WHERE e.id IS NULL
UNION ALL
SELECT 'msg_message.destinataires', 'not_null', 'role', e.id FROM (SELECT unnest(destinataires) AS e FROM msg_message) WHERE e.role IS NULL
)
