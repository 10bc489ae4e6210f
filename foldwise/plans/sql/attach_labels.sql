-- Distinct profiles with their current (latest, non-null) outcome, labelled 0
-- for the class of the lowest profile id and 1 for the other; values as doubles.
WITH d AS (SELECT DISTINCT profile_id, outcome, recorded_at FROM outcomes),
cur AS (
  SELECT profile_id, outcome
  FROM (SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY recorded_at DESC) AS rk FROM d)
  WHERE rk = 1 AND outcome IS NOT NULL
),
p AS (SELECT DISTINCT ON (profile_id) profile_id, x FROM profiles),
j AS (SELECT p.profile_id AS row_id, cur.outcome AS raw_label, p.x::DOUBLE[] AS x FROM p JOIN cur USING (profile_id)),
cls AS (SELECT raw_label, min(row_id) AS first_row FROM j GROUP BY 1)
SELECT j.row_id, j.raw_label,
       CASE WHEN cls.first_row = (SELECT min(first_row) FROM cls) THEN 0.0 ELSE 1.0 END::DOUBLE AS label,
       j.x
FROM j JOIN cls USING (raw_label)
