-- Per run and feature count: T1, T2, total fold-fit seconds, fit records, failed attempts.
WITH d AS (SELECT DISTINCT * FROM fit_times),
resolved AS (
  SELECT run_id, stage, n_features, estimator, "repeat", fold,
         max({"attempt": attempt, "seconds": seconds}) FILTER (WHERE seconds IS NOT NULL).seconds AS seconds,
         count(DISTINCT attempt)::INTEGER AS attempts,
         (count(DISTINCT attempt) FILTER (WHERE seconds IS NULL))::INTEGER AS failed,
         min({"attempt": attempt, "started_at": started_at}).started_at AS started_at
  FROM d GROUP BY ALL
)
SELECT run_id, n_features,
       max(seconds) FILTER (WHERE stage = 'select') AS t1,
       max(seconds) FILTER (WHERE stage = 'build') AS t2,
       CASE WHEN count(seconds) FILTER (WHERE stage = 'fit') = count(*) FILTER (WHERE stage = 'fit')
            THEN sum(seconds) FILTER (WHERE stage = 'fit') END AS fit_seconds,
       (count(*) FILTER (WHERE stage = 'fit'))::BIGINT AS n_fits,
       coalesce(sum(failed), 0)::BIGINT AS failed_attempts
FROM resolved GROUP BY ALL
