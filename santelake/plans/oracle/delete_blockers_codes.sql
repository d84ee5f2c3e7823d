WITH uses AS (
  SELECT 'tre_type_identifiant_structure' AS liste, type_identifiant_code AS code FROM etablissement
  UNION ALL SELECT 'tre_type_entite_juridique', ej_type_code FROM etablissement
  UNION ALL SELECT 'tre_profession', profession_code FROM professionnel
  UNION ALL SELECT 'tre_diplome', diplome_code FROM professionnel
  UNION ALL SELECT 'tre_mode_exercice', mode_exercice_code FROM situation_exercice
  UNION ALL SELECT 'tre_role_cercle', role_code FROM cercle_de_soin
  UNION ALL SELECT 'tre_type_rdv', type_rdv_code FROM rendez_vous
  UNION ALL SELECT 'tre_type_doc', type_document_code FROM document_sante
  UNION ALL SELECT 'tre_type_analyse', type_analyse_code FROM analyse_resultat
  UNION ALL SELECT 'tre_profession', code FROM nomenclature WHERE liste = 'jdv_profession_autorisee')
SELECT n.liste, n.code,
       (SELECT count(*) FROM uses u WHERE u.liste = n.liste AND u.code = n.code) AS blocking_rows,
       (SELECT count(*) FROM uses u WHERE u.liste = n.liste AND u.code = n.code) > 0 AS blocked
FROM nomenclature n WHERE n.liste <> 'jdv_profession_autorisee'
