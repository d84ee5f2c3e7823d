WITH {loaded_model},
label AS (SELECT liste, code, min(libelle) AS libelle FROM codes GROUP BY ALL),
links AS (
  SELECT * FROM cercle_de_soin
  WHERE role_code IN (SELECT code FROM nomenclature WHERE liste = 'tre_role_cercle')
    AND (date_fin IS NULL OR date_fin >= date_debut)
    AND patient_id IN (SELECT id FROM patients) AND professionnel_id IN (SELECT id FROM practitioners)
    AND (pathologie_id IS NULL OR pathologie_id IN (SELECT id FROM conditions))
  QUALIFY pathologie_id IS NULL OR row_number() OVER (
    PARTITION BY patient_id, professionnel_id, pathologie_id, role_code, date_debut ORDER BY id) = 1),
team AS (
  SELECT l.patient_id, list({'id': l.id, 'pro_nom': p.nom, 'pro_prenom': p.prenom, 'role_libelle': c.libelle,
      'pathologie_code': k.code, 'date_debut': l.date_debut, 'date_fin': l.date_fin} ORDER BY l.id) AS entries
  FROM links l JOIN practitioners p ON p.id = l.professionnel_id LEFT JOIN conditions k ON k.id = l.pathologie_id
  LEFT JOIN label c ON c.liste = 'tre_role_cercle' AND c.code = l.role_code GROUP BY ALL),
visits AS (
  SELECT v.patient_id, list({'id': a.id, 'date_heure_debut': a.date_heure_debut, 'date_heure_fin': a.date_heure_fin,
      'type_rdv_libelle': c.libelle, 'structure_nom': f.nom} ORDER BY a.id) AS entries
  FROM (SELECT DISTINCT id, unnest(patient_ids) AS patient_id FROM rendez_vous) v JOIN appointments a USING (id)
  LEFT JOIN facilities f ON f.id = a.structure_id
  LEFT JOIN label c ON c.liste = 'tre_type_rdv' AND c.code = a.type_rdv_code GROUP BY ALL),
papers AS (
  SELECT d.patient_id, list({'id': d.id, 'created_at': d.created_at, 'type_doc_libelle': c.libelle,
      'titre': d.titre, 'uri': d.uri} ORDER BY d.id) AS entries
  FROM document_sante d LEFT JOIN label c ON c.liste = 'tre_type_doc' AND c.code = d.type_document_code
  WHERE d.type_document_code IN (SELECT code FROM nomenclature WHERE liste = 'tre_type_doc')
    AND d.uri IS NOT NULL AND d.created_at IS NOT NULL
    AND (d.auteur_prof_id IS NULL OR d.auteur_prof_id IN (SELECT id FROM practitioners))
    AND (d.auteur_struct_id IS NULL OR d.auteur_struct_id IN (SELECT id FROM facilities)) GROUP BY ALL),
results AS (
  SELECT r.patient_id, list({'id': r.id, 'date_resultat': r.date_resultat, 'type_analyse_libelle': c.libelle,
      'labo_nom': f.nom, 'resume_texte': r.resume_texte} ORDER BY r.id) AS entries
  FROM (SELECT DISTINCT ON (id) * FROM analyse_resultat) r LEFT JOIN facilities f ON f.id = r.laboratoire_id
  LEFT JOIN label c ON c.liste = 'tre_type_analyse' AND c.code = r.type_analyse_code
  WHERE r.type_analyse_code IN (SELECT code FROM nomenclature WHERE liste = 'tre_type_analyse')
    AND r.date_resultat IS NOT NULL
    AND (r.prescripteur_id IS NULL OR r.prescripteur_id IN (SELECT id FROM practitioners))
    AND (r.laboratoire_id IS NULL OR f.id IS NOT NULL) GROUP BY ALL)
SELECT p.id AS patient_id, p.ins, p.nom, p.prenom, p.date_naissance, coalesce(t.entries, []) AS care_team,
  coalesce(v.entries, []) AS appointments, coalesce(d.entries, []) AS documents, coalesce(r.entries, []) AS results
FROM patients p LEFT JOIN team t ON t.patient_id = p.id LEFT JOIN visits v ON v.patient_id = p.id
LEFT JOIN papers d ON d.patient_id = p.id LEFT JOIN results r ON r.patient_id = p.id
