-- Distinct samples per logged run, repeat, fold and label; spread over the five
-- folds (a missing fold counts 0); samples of a run and repeat under several folds.
WITH b AS (
  SELECT DISTINCT run_id, "repeat", fold, label, sample_id FROM holdout_scores
),
sz AS (
  SELECT run_id, "repeat", fold, label, count(*) AS n_samples FROM b GROUP BY ALL
),
sp AS (
  SELECT run_id, "repeat", label,
         max(n_samples) - CASE WHEN count(*) >= 5 THEN min(n_samples) ELSE 0 END AS spread
  FROM sz GROUP BY ALL
),
per_sample AS (
  SELECT run_id, "repeat", sample_id, count(DISTINCT fold) AS nf FROM b GROUP BY ALL
),
cf AS (
  SELECT run_id, "repeat", count(*) FILTER (WHERE nf > 1) AS conflicts FROM per_sample GROUP BY ALL
)
SELECT run_id, "repeat", fold, label, n_samples::BIGINT AS n_samples,
       spread::BIGINT AS spread, conflicts::BIGINT AS conflicts
FROM sz JOIN sp USING (run_id, "repeat", label) JOIN cf USING (run_id, "repeat")
