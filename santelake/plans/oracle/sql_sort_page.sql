SELECT * FROM (
  SELECT row_number() OVER (ORDER BY date_naissance ASC NULLS LAST,
                                     nom COLLATE "binary" ASC NULLS LAST, id ASC) AS position,
         id, nom, date_naissance
  FROM patient)
WHERE position BETWEEN 101 AND 150
