WITH {loaded_model}
SELECT id, rpps, nom, prenom, profession_code, diplome_code FROM practitioners
