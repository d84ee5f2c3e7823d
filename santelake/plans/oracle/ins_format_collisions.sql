WITH r AS (SELECT id, ins, replace(ins, ' ', '') AS ins_digits FROM patient
           WHERE ins IS NOT NULL AND id IS NOT NULL)
SELECT ins_digits, count(*) AS n_rows, list_sort(list(DISTINCT id)) AS ids,
       count(DISTINCT ins) > 1 AS formats_differ
FROM r GROUP BY ins_digits HAVING count(DISTINCT id) >= 2
