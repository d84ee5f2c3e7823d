listed AS (
  SELECT DISTINCT liste, code, libelle FROM nomenclature
  WHERE liste IN ('tre_profession', 'tre_diplome', 'tre_mode_exercice',
                  'tre_type_identifiant_structure', 'tre_type_entite_juridique',
                  'tre_role_cercle', 'tre_type_rdv', 'tre_type_doc', 'tre_type_analyse',
                  'jdv_profession_autorisee')
    AND code IS NOT NULL
    AND (liste = 'jdv_profession_autorisee' OR libelle IS NOT NULL)),
codes AS (
  SELECT * FROM listed WHERE liste <> 'jdv_profession_autorisee'
  UNION ALL
  SELECT * FROM listed b WHERE b.liste = 'jdv_profession_autorisee'
    AND EXISTS (SELECT 1 FROM listed p WHERE p.liste = 'tre_profession' AND p.code = b.code)),
entity_candidates AS (
  SELECT * FROM etablissement
  WHERE entite_juridique_id IS NOT NULL AND ej_siret IS NOT NULL
    AND ej_raison_sociale IS NOT NULL AND ej_type_code IS NOT NULL
    AND ej_type_code IN (SELECT code FROM nomenclature WHERE liste = 'tre_type_entite_juridique')),
entity_firsts AS (
  SELECT entite_juridique_id AS id, ej_siret AS siret, ej_raison_sociale AS raison_sociale,
         ej_type_code AS type_code
  FROM (SELECT *, row_number() OVER (PARTITION BY entite_juridique_id ORDER BY id) AS rn
        FROM entity_candidates) WHERE rn = 1),
entities AS (
  SELECT id, siret, raison_sociale, type_code
  FROM (SELECT *, row_number() OVER (PARTITION BY siret ORDER BY id) AS rn FROM entity_firsts)
  WHERE rn = 1),
facility_candidates AS (
  SELECT id, nom, type_identifiant_code, identifiant, entite_juridique_id FROM etablissement
  WHERE id IS NOT NULL AND nom IS NOT NULL AND type_identifiant_code IS NOT NULL
    AND identifiant IS NOT NULL
    AND type_identifiant_code IN (SELECT code FROM nomenclature
                                  WHERE liste = 'tre_type_identifiant_structure')
    AND (entite_juridique_id IS NULL OR entite_juridique_id IN (SELECT id FROM entities))),
facilities AS (
  SELECT id, nom, type_identifiant_code, identifiant, entite_juridique_id
  FROM (SELECT *, row_number() OVER (PARTITION BY type_identifiant_code, identifiant
                                     ORDER BY id) AS rn FROM facility_candidates)
  WHERE rn = 1),
practitioners AS (
  SELECT id, rpps, nom, prenom, profession_code, diplome_code
  FROM (SELECT *, row_number() OVER (PARTITION BY rpps ORDER BY id) AS rn FROM professionnel
        WHERE id IS NOT NULL AND rpps IS NOT NULL AND nom IS NOT NULL AND prenom IS NOT NULL
          AND profession_code IN (SELECT code FROM nomenclature WHERE liste = 'tre_profession')
          AND diplome_code IN (SELECT code FROM nomenclature WHERE liste = 'tre_diplome'))
  WHERE rn = 1),
patient_candidates AS (
  SELECT id, ins, nom, prenom, date_naissance FROM patient
  WHERE id IS NOT NULL AND nom IS NOT NULL AND prenom IS NOT NULL),
patients AS (
  SELECT * FROM patient_candidates WHERE ins IS NULL
  UNION ALL
  SELECT id, ins, nom, prenom, date_naissance
  FROM (SELECT *, row_number() OVER (PARTITION BY ins ORDER BY id) AS rn
        FROM patient_candidates WHERE ins IS NOT NULL)
  WHERE rn = 1),
conditions AS (
  SELECT id, code, libelle FROM pathologie
  WHERE id IS NOT NULL AND code IS NOT NULL AND libelle IS NOT NULL),
appointments AS (
  SELECT id, structure_id, type_rdv_code, date_heure_debut, date_heure_fin, lieu, objet
  FROM rendez_vous
  WHERE id IS NOT NULL AND type_rdv_code IS NOT NULL AND date_heure_debut IS NOT NULL
    AND date_heure_fin IS NOT NULL
    AND type_rdv_code IN (SELECT code FROM nomenclature WHERE liste = 'tre_type_rdv')
    AND date_heure_fin > date_heure_debut
    AND (structure_id IS NULL OR structure_id IN (SELECT id FROM facilities))),
feed AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at) AS rn
        FROM msg_message WHERE id IS NOT NULL)
  WHERE rn = 1),
messages AS (
  SELECT id, thread_id, sender_role, sender_pro_id, sender_patient_id, contenu, created_at
  FROM feed
  WHERE thread_id IS NOT NULL AND contenu IS NOT NULL AND created_at IS NOT NULL
    AND sender_role IN ('professionnel', 'patient', 'secretaire')
    AND (sender_pro_id IS NULL OR sender_pro_id IN (SELECT id FROM practitioners))
    AND (sender_patient_id IS NULL OR sender_patient_id IN (SELECT id FROM patients)))
