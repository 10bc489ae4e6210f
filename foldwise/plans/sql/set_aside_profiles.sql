-- Labelled profiles that cannot be fitted, with the reason: wrong length,
-- null values or NaN values, checked in that order.
WITH d AS (SELECT DISTINCT profile_id, outcome, recorded_at FROM outcomes),
cur AS (
  SELECT profile_id, outcome
  FROM (SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY recorded_at DESC) AS rk FROM d)
  WHERE rk = 1 AND outcome IS NOT NULL
),
p AS (SELECT DISTINCT ON (profile_id) profile_id, x FROM profiles),
j AS (SELECT p.profile_id AS row_id, cur.outcome AS raw_label, p.x::DOUBLE[] AS x FROM p JOIN cur USING (profile_id)),
v AS (
  SELECT row_id, raw_label, len(x) AS n_values,
         len(list_filter(x, lambda e: e IS NULL)) AS n_null,
         len(list_filter(x, lambda e: isnan(e))) AS n_nan
  FROM j
)
SELECT row_id, raw_label,
       CASE WHEN n_values <> 1000 THEN printf('length %d, expected %d', n_values, 1000)
            WHEN n_null > 0 THEN printf('%d null values', n_null)
            WHEN n_nan > 0 THEN printf('%d NaN values', n_nan) END AS reason
FROM v
WHERE n_values <> 1000 OR n_null > 0 OR n_nan > 0
