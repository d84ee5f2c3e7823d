WITH {loaded_model}
SELECT id, patient_id, auteur_prof_id, auteur_struct_id, type_document_code, uri, titre, created_at
FROM document_sante
WHERE id IS NOT NULL AND type_document_code IS NOT NULL AND uri IS NOT NULL
  AND created_at IS NOT NULL
  AND type_document_code IN (SELECT code FROM nomenclature WHERE liste = 'tre_type_doc')
  AND (patient_id IS NULL OR patient_id IN (SELECT id FROM patients))
  AND (auteur_prof_id IS NULL OR auteur_prof_id IN (SELECT id FROM practitioners))
  AND (auteur_struct_id IS NULL OR auteur_struct_id IN (SELECT id FROM facilities))
