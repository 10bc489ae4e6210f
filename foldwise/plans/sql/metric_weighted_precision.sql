-- Weighted precision per fold: a class never predicted adds 0.
WITH r AS (
  SELECT DISTINCT run_id, estimator, n_features, "repeat", param_index, fold, sample_id,
         label, prediction, raw_score
  FROM holdout_scores
  WHERE prediction IS NOT NULL AND raw_score IS NOT NULL
),
s AS (
  SELECT run_id, estimator, n_features, "repeat", param_index, fold,
         count(*)::DOUBLE AS n,
         count(*) FILTER (WHERE label = 0)::DOUBLE AS n0,
         count(*) FILTER (WHERE label = 1)::DOUBLE AS n1,
         count(*) FILTER (WHERE prediction = 0)::DOUBLE AS p0,
         count(*) FILTER (WHERE prediction = 1)::DOUBLE AS p1,
         count(*) FILTER (WHERE label = 0 AND prediction = 0)::DOUBLE AS tp0,
         count(*) FILTER (WHERE label = 1 AND prediction = 1)::DOUBLE AS tp1
  FROM r
  GROUP BY ALL
)
SELECT run_id, estimator, n_features, "repeat", param_index, fold,
       CASE WHEN n0 > 0 THEN (n0 / n) * CASE WHEN p0 > 0 THEN tp0 / p0 ELSE 0 END ELSE 0 END
     + CASE WHEN n1 > 0 THEN (n1 / n) * CASE WHEN p1 > 0 THEN tp1 / p1 ELSE 0 END ELSE 0 END AS weighted_precision
FROM s
