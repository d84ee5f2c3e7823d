SELECT * FROM professionnel
WHERE profession_code IN (SELECT code FROM nomenclature
                          WHERE liste = 'jdv_profession_autorisee')
