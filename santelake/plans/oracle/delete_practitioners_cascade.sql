WITH cohort AS (SELECT id FROM professionnel WHERE profession_code = 'PODO')
SELECT DISTINCT * FROM (
  SELECT 'professionnel' AS table_name, id AS row_id, id AS parent_id, 'delete' AS action
  FROM professionnel WHERE id IN (SELECT id FROM cohort)
  UNION ALL SELECT 'situation_exercice', id, professionnel_id, 'delete' FROM situation_exercice
  WHERE professionnel_id IN (SELECT id FROM cohort)
  UNION ALL SELECT 'cercle_de_soin', id, professionnel_id, 'delete' FROM cercle_de_soin
  WHERE professionnel_id IN (SELECT id FROM cohort)
  UNION ALL SELECT 'rdv_professionnel', id, p, 'delete'
  FROM (SELECT id, unnest(professionnel_ids) AS p FROM rendez_vous)
  WHERE p IN (SELECT id FROM cohort)
  UNION ALL SELECT 'message_destinataire', e.id, e.pro_id, 'delete'
  FROM (SELECT unnest(destinataires) AS e FROM msg_message)
  WHERE e.pro_id IN (SELECT id FROM cohort)
  UNION ALL SELECT 'alerte', id, cible_pro_id, 'delete' FROM alerte
  WHERE cible_pro_id IN (SELECT id FROM cohort)
  UNION ALL SELECT 'document', id, auteur_prof_id, 'set_null' FROM document_sante
  WHERE auteur_prof_id IN (SELECT id FROM cohort)
  UNION ALL SELECT 'message', id, sender_pro_id, 'set_null' FROM msg_message
  WHERE sender_pro_id IN (SELECT id FROM cohort)
  UNION ALL SELECT 'analyse_resultat', id, prescripteur_id, 'set_null' FROM analyse_resultat
  WHERE prescripteur_id IN (SELECT id FROM cohort))
