WITH {loaded_model}
SELECT id, type_code, cible_pro_id, cible_struct_id, payload_json, created_at,
       coalesce(lu, false) AS lu
FROM alerte
WHERE id IS NOT NULL AND created_at IS NOT NULL AND type_code = 'ANALYSE_RESULTAT'
  AND payload_json IS NOT NULL AND json_valid(payload_json)
  AND (cible_pro_id IS NULL OR cible_pro_id IN (SELECT id FROM practitioners))
  AND (cible_struct_id IS NULL OR cible_struct_id IN (SELECT id FROM facilities))
