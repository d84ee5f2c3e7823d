SELECT DISTINCT table_name, 'foreign_key' AS rule, column_name, row_id FROM (
SELECT 'etablissement' AS table_name, 'type_identifiant_code' AS column_name, id AS row_id FROM etablissement
WHERE type_identifiant_code IS NOT NULL AND type_identifiant_code NOT IN (SELECT code FROM nomenclature WHERE liste = 'tre_type_identifiant_structure' AND code IS NOT NULL)
UNION ALL
SELECT 'etablissement' AS table_name, 'ej_type_code' AS column_name, id AS row_id FROM etablissement
WHERE ej_type_code IS NOT NULL AND ej_type_code NOT IN (SELECT code FROM nomenclature WHERE liste = 'tre_type_entite_juridique' AND code IS NOT NULL)
UNION ALL
SELECT 'professionnel' AS table_name, 'profession_code' AS column_name, id AS row_id FROM professionnel
WHERE profession_code IS NOT NULL AND profession_code NOT IN (SELECT code FROM nomenclature WHERE liste = 'tre_profession' AND code IS NOT NULL)
UNION ALL
SELECT 'professionnel' AS table_name, 'diplome_code' AS column_name, id AS row_id FROM professionnel
WHERE diplome_code IS NOT NULL AND diplome_code NOT IN (SELECT code FROM nomenclature WHERE liste = 'tre_diplome' AND code IS NOT NULL)
UNION ALL
SELECT 'situation_exercice' AS table_name, 'mode_exercice_code' AS column_name, id AS row_id FROM situation_exercice
WHERE mode_exercice_code IS NOT NULL AND mode_exercice_code NOT IN (SELECT code FROM nomenclature WHERE liste = 'tre_mode_exercice' AND code IS NOT NULL)
UNION ALL
SELECT 'cercle_de_soin' AS table_name, 'role_code' AS column_name, id AS row_id FROM cercle_de_soin
WHERE role_code IS NOT NULL AND role_code NOT IN (SELECT code FROM nomenclature WHERE liste = 'tre_role_cercle' AND code IS NOT NULL)
UNION ALL
SELECT 'rendez_vous' AS table_name, 'type_rdv_code' AS column_name, id AS row_id FROM rendez_vous
WHERE type_rdv_code IS NOT NULL AND type_rdv_code NOT IN (SELECT code FROM nomenclature WHERE liste = 'tre_type_rdv' AND code IS NOT NULL)
UNION ALL
SELECT 'document_sante' AS table_name, 'type_document_code' AS column_name, id AS row_id FROM document_sante
WHERE type_document_code IS NOT NULL AND type_document_code NOT IN (SELECT code FROM nomenclature WHERE liste = 'tre_type_doc' AND code IS NOT NULL)
UNION ALL
SELECT 'analyse_resultat' AS table_name, 'type_analyse_code' AS column_name, id AS row_id FROM analyse_resultat
WHERE type_analyse_code IS NOT NULL AND type_analyse_code NOT IN (SELECT code FROM nomenclature WHERE liste = 'tre_type_analyse' AND code IS NOT NULL)
UNION ALL
SELECT 'situation_exercice', 'professionnel_id', id FROM situation_exercice
WHERE professionnel_id IS NOT NULL AND professionnel_id NOT IN (SELECT id FROM professionnel WHERE id IS NOT NULL)
UNION ALL
SELECT 'cercle_de_soin', 'professionnel_id', id FROM cercle_de_soin
WHERE professionnel_id IS NOT NULL AND professionnel_id NOT IN (SELECT id FROM professionnel WHERE id IS NOT NULL)
UNION ALL
SELECT 'document_sante', 'auteur_prof_id', id FROM document_sante
WHERE auteur_prof_id IS NOT NULL AND auteur_prof_id NOT IN (SELECT id FROM professionnel WHERE id IS NOT NULL)
UNION ALL
SELECT 'msg_message', 'sender_pro_id', id FROM msg_message
WHERE sender_pro_id IS NOT NULL AND sender_pro_id NOT IN (SELECT id FROM professionnel WHERE id IS NOT NULL)
UNION ALL
SELECT 'analyse_resultat', 'prescripteur_id', id FROM analyse_resultat
WHERE prescripteur_id IS NOT NULL AND prescripteur_id NOT IN (SELECT id FROM professionnel WHERE id IS NOT NULL)
UNION ALL
SELECT 'alerte', 'cible_pro_id', id FROM alerte
WHERE cible_pro_id IS NOT NULL AND cible_pro_id NOT IN (SELECT id FROM professionnel WHERE id IS NOT NULL)
UNION ALL
SELECT 'cercle_de_soin', 'patient_id', id FROM cercle_de_soin
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM patient WHERE id IS NOT NULL)
UNION ALL
SELECT 'document_sante', 'patient_id', id FROM document_sante
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM patient WHERE id IS NOT NULL)
UNION ALL
SELECT 'analyse_resultat', 'patient_id', id FROM analyse_resultat
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM patient WHERE id IS NOT NULL)
UNION ALL
SELECT 'msg_message', 'sender_patient_id', id FROM msg_message
WHERE sender_patient_id IS NOT NULL AND sender_patient_id NOT IN (SELECT id FROM patient WHERE id IS NOT NULL)
UNION ALL
SELECT 'situation_exercice', 'structure_id', id FROM situation_exercice
WHERE structure_id IS NOT NULL AND structure_id NOT IN (SELECT id FROM etablissement WHERE id IS NOT NULL)
UNION ALL
SELECT 'rendez_vous', 'structure_id', id FROM rendez_vous
WHERE structure_id IS NOT NULL AND structure_id NOT IN (SELECT id FROM etablissement WHERE id IS NOT NULL)
UNION ALL
SELECT 'document_sante', 'auteur_struct_id', id FROM document_sante
WHERE auteur_struct_id IS NOT NULL AND auteur_struct_id NOT IN (SELECT id FROM etablissement WHERE id IS NOT NULL)
UNION ALL
SELECT 'analyse_resultat', 'laboratoire_id', id FROM analyse_resultat
WHERE laboratoire_id IS NOT NULL AND laboratoire_id NOT IN (SELECT id FROM etablissement WHERE id IS NOT NULL)
UNION ALL
SELECT 'alerte', 'cible_struct_id', id FROM alerte
WHERE cible_struct_id IS NOT NULL AND cible_struct_id NOT IN (SELECT id FROM etablissement WHERE id IS NOT NULL)
UNION ALL
SELECT 'cercle_de_soin', 'pathologie_id', id FROM cercle_de_soin
WHERE pathologie_id IS NOT NULL AND pathologie_id NOT IN (SELECT id FROM pathologie WHERE id IS NOT NULL)
UNION ALL
SELECT 'rendez_vous', 'patient_ids', id FROM (SELECT id, unnest(patient_ids) AS ref FROM rendez_vous)
WHERE ref IS NOT NULL AND ref NOT IN (SELECT id FROM patient WHERE id IS NOT NULL)
UNION ALL
SELECT 'rendez_vous', 'professionnel_ids', id FROM (SELECT id, unnest(professionnel_ids) AS ref FROM rendez_vous)
WHERE ref IS NOT NULL AND ref NOT IN (SELECT id FROM professionnel WHERE id IS NOT NULL)
UNION ALL
SELECT 'msg_message.destinataires', 'pro_id', e.id FROM (SELECT unnest(destinataires) AS e FROM msg_message)
WHERE e.pro_id IS NOT NULL AND e.pro_id NOT IN (SELECT id FROM professionnel WHERE id IS NOT NULL)
UNION ALL
SELECT 'msg_message.destinataires', 'patient_id', e.id FROM (SELECT unnest(destinataires) AS e FROM msg_message)
WHERE e.patient_id IS NOT NULL AND e.patient_id NOT IN (SELECT id FROM patient WHERE id IS NOT NULL)
UNION ALL
SELECT 'nomenclature', 'code', NULL FROM nomenclature
WHERE liste = 'jdv_profession_autorisee' AND code NOT IN (SELECT code FROM nomenclature WHERE liste = 'tre_profession' AND code IS NOT NULL)
)
