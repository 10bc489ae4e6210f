-- Current outcome per profile: the latest entry wins, even a pending one.
WITH d AS (SELECT DISTINCT profile_id, outcome, recorded_at, source FROM outcomes),
r AS (
  SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY recorded_at DESC) AS rk,
         count(*) OVER (PARTITION BY profile_id) AS n_entries
  FROM d
)
SELECT profile_id, outcome, recorded_at, source, n_entries::BIGINT AS n_entries FROM r WHERE rk = 1
