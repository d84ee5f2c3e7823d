SELECT * FROM alerte
WHERE cible_pro_id IN (SELECT id FROM professionnel WHERE profession_code = 'MEDG')
  AND coalesce(lu, false) = false
