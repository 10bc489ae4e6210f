-- One record per stage of work: highest successful attempt, attempts, failures, first start.
WITH d AS (SELECT DISTINCT * FROM fit_times),
resolved AS (
  SELECT run_id, stage, n_features, estimator, "repeat", fold,
         max({"attempt": attempt, "seconds": seconds}) FILTER (WHERE seconds IS NOT NULL).seconds AS seconds,
         count(DISTINCT attempt)::INTEGER AS attempts,
         (count(DISTINCT attempt) FILTER (WHERE seconds IS NULL))::INTEGER AS failed,
         min({"attempt": attempt, "started_at": started_at}).started_at AS started_at
  FROM d GROUP BY ALL
)
SELECT * FROM resolved
