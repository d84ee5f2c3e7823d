WITH {loaded_model}
SELECT id, siret, raison_sociale, type_code FROM entities
