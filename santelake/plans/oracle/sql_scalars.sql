SELECT id,
       CASE WHEN nom IS NULL THEN prenom ELSE upper(trim(nom, ' ')) || ' ' || prenom END
         AS display_name,
       date_trunc('month', date_naissance)::DATE AS birth_month,
       CAST(floor(((2026 * 12 + 1) - (year(date_naissance) * 12 + month(date_naissance))
                   - CASE WHEN day(date_naissance) > 1 THEN 1 ELSE 0 END) / 12.0) AS INT) AS age
FROM patient
