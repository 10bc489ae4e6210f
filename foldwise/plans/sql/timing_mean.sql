-- T4: mean fold-fit seconds; null if a fold never succeeded.
WITH d AS (SELECT DISTINCT * FROM fit_times),
resolved AS (
  SELECT run_id, stage, n_features, estimator, "repeat", fold,
         max({"attempt": attempt, "seconds": seconds}) FILTER (WHERE seconds IS NOT NULL).seconds AS seconds,
         count(DISTINCT attempt)::INTEGER AS attempts,
         (count(DISTINCT attempt) FILTER (WHERE seconds IS NULL))::INTEGER AS failed,
         min({"attempt": attempt, "started_at": started_at}).started_at AS started_at
  FROM d GROUP BY ALL
),
t4 AS (
  SELECT run_id, estimator, n_features, "repeat",
         CASE WHEN count(seconds) = count(*) THEN avg(seconds) END AS t4,
         count(DISTINCT fold)::INTEGER AS n_folds
  FROM resolved WHERE stage = 'fit' GROUP BY ALL
)
SELECT * FROM t4
