WITH staging AS (
  SELECT s.id AS situation_id, p.rpps
  FROM situation_exercice s JOIN professionnel p ON p.id = s.professionnel_id)
SELECT st.situation_id, st.rpps, p.id AS professionnel_id
FROM staging st JOIN professionnel p ON p.rpps = st.rpps
