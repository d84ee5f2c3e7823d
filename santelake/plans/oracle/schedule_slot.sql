SELECT id AS structure_id, TIMESTAMPTZ '2026-06-02 08:00:00+00' AS date_heure_debut,
       TIMESTAMPTZ '2026-06-02 08:30:00+00' AS date_heure_fin
FROM etablissement
