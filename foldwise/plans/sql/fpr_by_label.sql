-- False-positive rate of each metric label per fold.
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
SELECT run_id, estimator, n_features, "repeat", param_index, fold, 0 AS metric_label,
       CASE WHEN n - n0 > 0 THEN (p0 - tp0) / (n - n0) END AS fpr
FROM s
UNION ALL
SELECT run_id, estimator, n_features, "repeat", param_index, fold, 1 AS metric_label,
       CASE WHEN n - n1 > 0 THEN (p1 - tp1) / (n - n1) END AS fpr
FROM s
