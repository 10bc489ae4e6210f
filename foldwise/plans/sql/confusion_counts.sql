-- Held-out rows per fold, true label and predicted label; failed scorings
-- left out, exact repeats counted once.
WITH r AS (
  SELECT DISTINCT run_id, estimator, n_features, "repeat", param_index, fold, sample_id,
         label, prediction, raw_score
  FROM holdout_scores
  WHERE prediction IS NOT NULL AND raw_score IS NOT NULL
)
SELECT run_id, estimator, n_features, "repeat", param_index, fold, label, prediction,
       count(*)::BIGINT AS n
FROM r
GROUP BY ALL
