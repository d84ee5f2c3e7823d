WITH fac AS (
  SELECT id FROM etablissement e
  WHERE type_identifiant_code IS NOT NULL AND identifiant IS NOT NULL AND id IS NOT NULL
    AND (SELECT count(DISTINCT id) FROM etablissement o
         WHERE o.type_identifiant_code = e.type_identifiant_code
           AND o.identifiant = e.identifiant) >= 2),
rpps AS (
  SELECT id FROM professionnel p WHERE rpps IS NOT NULL AND id IS NOT NULL
    AND (SELECT count(DISTINCT id) FROM professionnel o WHERE o.rpps = p.rpps) >= 2),
ins AS (
  SELECT id FROM patient p WHERE ins IS NOT NULL AND id IS NOT NULL
    AND (SELECT count(DISTINCT id) FROM patient o WHERE o.ins = p.ins) >= 2),
links AS (
  SELECT c.id FROM cercle_de_soin c
  JOIN (SELECT patient_id, professionnel_id, pathologie_id, role_code, date_debut
        FROM cercle_de_soin
        WHERE patient_id IS NOT NULL AND professionnel_id IS NOT NULL
          AND pathologie_id IS NOT NULL AND role_code IS NOT NULL AND date_debut IS NOT NULL
          AND id IS NOT NULL
        GROUP BY ALL HAVING count(DISTINCT id) >= 2) g
    USING (patient_id, professionnel_id, pathologie_id, role_code, date_debut)
  WHERE c.id IS NOT NULL),
siret AS (
  SELECT e.id FROM etablissement e
  JOIN (SELECT ej_siret FROM etablissement
        WHERE ej_siret IS NOT NULL AND entite_juridique_id IS NOT NULL
        GROUP BY ej_siret HAVING count(DISTINCT entite_juridique_id) >= 2) g USING (ej_siret)
  WHERE e.entite_juridique_id IS NOT NULL AND e.id IS NOT NULL)
SELECT DISTINCT * FROM (
  SELECT 'etablissement' AS table_name, 'unique' AS rule,
         'type_identifiant_code,identifiant' AS column_name, id AS row_id FROM fac
  UNION ALL SELECT 'professionnel', 'unique', 'rpps', id FROM rpps
  UNION ALL SELECT 'patient', 'unique', 'ins', id FROM ins
  UNION ALL SELECT 'cercle_de_soin', 'unique',
                   'patient_id,professionnel_id,pathologie_id,role_code,date_debut', id FROM links
  UNION ALL SELECT 'etablissement', 'unique', 'ej_siret', id FROM siret)
