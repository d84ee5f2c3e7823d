WITH {loaded_model}
SELECT liste, code, libelle FROM codes
