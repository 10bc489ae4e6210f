-- Profile ids occurring more than once: rows, and distinct rows among them.
WITH c AS (SELECT profile_id, count(*) AS n_rows FROM profiles GROUP BY 1 HAVING count(*) > 1),
d AS (
  SELECT profile_id, count(*) AS n_distinct_rows
  FROM (SELECT DISTINCT * FROM profiles WHERE profile_id IN (SELECT profile_id FROM c))
  GROUP BY 1
)
SELECT profile_id, n_rows::BIGINT AS n_rows, n_distinct_rows::BIGINT AS n_distinct_rows
FROM c JOIN d USING (profile_id)
