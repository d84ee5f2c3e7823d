WITH dup AS (
  SELECT 'etablissement' AS t, id FROM etablissement GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'professionnel', id FROM professionnel GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'situation_exercice', id FROM situation_exercice GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'patient', id FROM patient GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'pathologie', id FROM pathologie GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'cercle_de_soin', id FROM cercle_de_soin GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'rendez_vous', id FROM rendez_vous GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'document_sante', id FROM document_sante GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'msg_message', id FROM msg_message GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'analyse_resultat', id FROM analyse_resultat GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'alerte', id FROM alerte GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'msg_message.destinataires', e.id
            FROM (SELECT unnest(destinataires) AS e FROM msg_message)
            GROUP BY e.id HAVING count(*) > 1)
SELECT DISTINCT t AS table_name, 'duplicate_key' AS rule, 'id' AS column_name, id AS row_id
FROM dup WHERE id IS NOT NULL
UNION
SELECT 'rendez_vous', 'duplicate_key', 'patient_ids', id FROM rendez_vous
WHERE len(list_distinct(list_filter(patient_ids, lambda x: x IS NOT NULL)))
      < len(list_filter(patient_ids, lambda x: x IS NOT NULL))
UNION
SELECT 'rendez_vous', 'duplicate_key', 'professionnel_ids', id FROM rendez_vous
WHERE len(list_distinct(list_filter(professionnel_ids, lambda x: x IS NOT NULL)))
      < len(list_filter(professionnel_ids, lambda x: x IS NOT NULL))
