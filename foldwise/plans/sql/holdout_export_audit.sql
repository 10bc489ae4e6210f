-- Per run: all rows, distinct rows, failed scorings, exports more than an hour
-- after scoring, first scoring and last export.
WITH t AS (
  SELECT run_id, count(*) AS n_rows, min(scored_at) AS first_scored_at,
         max(exported_at) AS last_exported_at
  FROM holdout_scores GROUP BY run_id
),
d AS (SELECT DISTINCT * FROM holdout_scores),
a AS (
  SELECT run_id, count(*) AS n_distinct_rows,
         count(*) FILTER (WHERE prediction IS NULL OR raw_score IS NULL) AS n_failed,
         count(*) FILTER (WHERE exported_at > scored_at + INTERVAL 1 HOUR) AS n_late
  FROM d GROUP BY run_id
)
SELECT run_id, n_rows::BIGINT AS n_rows, n_distinct_rows::BIGINT AS n_distinct_rows,
       n_failed::BIGINT AS n_failed, n_late::BIGINT AS n_late, first_scored_at, last_exported_at
FROM t JOIN a USING (run_id)
