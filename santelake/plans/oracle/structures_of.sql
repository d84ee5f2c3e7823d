SELECT * FROM etablissement
WHERE entite_juridique_id IN (SELECT entite_juridique_id FROM etablissement
                              WHERE ej_type_code = 'EJ_CLP' AND entite_juridique_id IS NOT NULL)
