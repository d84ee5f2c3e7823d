WITH {loaded_model},
visits AS (
  SELECT DISTINCT r.id AS rdv_id, a.date_heure_debut AS start, (a.date_heure_debut AT TIME ZONE 'UTC')::DATE AS day,
         p.id AS patient_id, r.professionnel_ids
  FROM (SELECT id, unnest(patient_ids) AS patient_id, professionnel_ids FROM rendez_vous) r
  JOIN appointments a ON a.id = r.id JOIN patients p ON p.id = r.patient_id
  WHERE a.date_heure_debut >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND a.date_heure_debut < TIMESTAMPTZ '2026-02-01 00:00:00+00'),
team AS (
  SELECT v.rdv_id, v.patient_id, list_sort(list(DISTINCT c.professionnel_id)) AS care_team
  FROM visits v JOIN cercle_de_soin c ON c.patient_id = v.patient_id AND c.date_debut <= v.day
    AND (c.date_fin IS NULL OR c.date_fin >= v.day)
  WHERE c.role_code IN (SELECT code FROM nomenclature WHERE liste = 'tre_role_cercle')
    AND (c.date_fin IS NULL OR c.date_fin >= c.date_debut)
    AND c.professionnel_id IN (SELECT id FROM practitioners)
    AND (c.pathologie_id IS NULL OR c.pathologie_id IN (SELECT id FROM conditions))
  GROUP BY ALL),
last_results AS (
  SELECT v.rdv_id, v.patient_id, arg_max(r.id, (r.date_resultat, r.id)) AS id
  FROM visits v JOIN analyse_resultat r ON r.patient_id = v.patient_id AND r.date_resultat < v.day
  WHERE r.type_analyse_code IN (SELECT code FROM nomenclature WHERE liste = 'tre_type_analyse')
    AND (r.prescripteur_id IS NULL OR r.prescripteur_id IN (SELECT id FROM practitioners))
    AND (r.laboratoire_id IS NULL OR r.laboratoire_id IN (SELECT id FROM facilities))
  GROUP BY ALL),
last_documents AS (
  SELECT v.rdv_id, v.patient_id, arg_max(d.id, (d.created_at, d.id)) AS id
  FROM visits v JOIN document_sante d ON d.patient_id = v.patient_id AND d.created_at < v.start
  WHERE d.type_document_code IN (SELECT code FROM nomenclature WHERE liste = 'tre_type_doc') AND d.uri IS NOT NULL
    AND (d.auteur_prof_id IS NULL OR d.auteur_prof_id IN (SELECT id FROM practitioners))
    AND (d.auteur_struct_id IS NULL OR d.auteur_struct_id IN (SELECT id FROM facilities))
  GROUP BY ALL),
staff AS (
  SELECT DISTINCT v.rdv_id, v.start, p.id AS pro_id
  FROM (SELECT rdv_id, start, unnest(professionnel_ids) AS pro_id FROM visits) v JOIN practitioners p ON p.id = v.pro_id),
unread AS (
  SELECT s.rdv_id, count(DISTINCT a.id) AS n
  FROM staff s JOIN alerte a ON a.cible_pro_id = s.pro_id AND a.created_at < s.start
  WHERE NOT coalesce(a.lu, false) AND a.type_code = 'ANALYSE_RESULTAT' AND json_valid(a.payload_json)
    AND (a.cible_struct_id IS NULL OR a.cible_struct_id IN (SELECT id FROM facilities))
  GROUP BY ALL)
SELECT v.rdv_id, v.patient_id, coalesce(t.care_team, []) AS care_team, r.id AS last_result_id,
       d.id AS last_document_id, coalesce(u.n, 0) AS n_unread_alerts
FROM (SELECT DISTINCT rdv_id, patient_id FROM visits) v LEFT JOIN team t USING (rdv_id, patient_id)
LEFT JOIN last_results r USING (rdv_id, patient_id) LEFT JOIN last_documents d USING (rdv_id, patient_id)
LEFT JOIN unread u USING (rdv_id)
