WITH {loaded_model}
SELECT id, ins, nom, prenom, date_naissance FROM patients
