SELECT patient_id, list_sort(list(DISTINCT professionnel_id)) AS members,
       count(DISTINCT professionnel_id)::INT AS n_members
FROM cercle_de_soin WHERE patient_id IS NOT NULL AND professionnel_id IS NOT NULL
GROUP BY patient_id
