WITH {loaded_model}
SELECT id, nom, type_identifiant_code, identifiant, entite_juridique_id FROM facilities
