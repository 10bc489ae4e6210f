-- Exact ROC area per fold: mean over (label 1, label 0) pairs, ties 0.5.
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
),
pairs AS (
  SELECT p.run_id, p.estimator, p.n_features, p."repeat", p.param_index, p.fold,
         sum(CASE WHEN p.raw_score > q.raw_score THEN 1.0
                  WHEN p.raw_score = q.raw_score THEN 0.5 ELSE 0.0 END) AS wins
  FROM r p
  JOIN r q
    ON p.run_id = q.run_id AND p.estimator = q.estimator AND p.n_features = q.n_features
   AND p."repeat" = q."repeat" AND p.param_index = q.param_index AND p.fold = q.fold
  WHERE p.label = 1 AND q.label = 0
  GROUP BY ALL
)
SELECT run_id, estimator, n_features, "repeat", param_index, fold,
       CASE WHEN n1 > 0 AND n0 > 0 THEN coalesce(wins, 0) / (n1 * n0) END AS auc
FROM s LEFT JOIN pairs USING (run_id, estimator, n_features, "repeat", param_index, fold)
