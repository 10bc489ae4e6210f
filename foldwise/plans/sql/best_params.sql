-- Best map per estimator and metric: lowest FPR, highest otherwise, nulls last, lowest index on ties.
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
,
a AS (
  SELECT run_id, estimator, n_features, "repeat", param_index, fold,
         CASE WHEN n1 > 0 AND n0 > 0 THEN coalesce(wins, 0) / (n1 * n0) END AS auc,
         CASE WHEN n - n0 > 0 THEN (p0 - tp0) / (n - n0) END AS fpr,
         CASE WHEN n0 > 0 THEN (n0 / n) * CASE WHEN p0 > 0 THEN tp0 / p0 ELSE 0 END ELSE 0 END
       + CASE WHEN n1 > 0 THEN (n1 / n) * CASE WHEN p1 > 0 THEN tp1 / p1 ELSE 0 END ELSE 0 END AS wp,
         CASE WHEN n0 > 0 THEN (n0 / n) * (tp0 / n0) ELSE 0 END
       + CASE WHEN n1 > 0 THEN (n1 / n) * (tp1 / n1) ELSE 0 END AS wr,
         (tp0 + tp1) / n AS acc,
         CASE WHEN n0 > 0 THEN (n0 / n) * 2 * tp0 / (n0 + p0) ELSE 0 END
       + CASE WHEN n1 > 0 THEN (n1 / n) * 2 * tp1 / (n1 + p1) ELSE 0 END AS f1
  FROM s LEFT JOIN pairs USING (run_id, estimator, n_features, "repeat", param_index, fold)
),
fm AS (
  SELECT run_id, estimator, n_features, "repeat", param_index, fold, 'areaUnderROC' AS metric, auc AS value FROM a
  UNION ALL SELECT run_id, estimator, n_features, "repeat", param_index, fold, 'falsePositiveRateByLabel', fpr FROM a
  UNION ALL SELECT run_id, estimator, n_features, "repeat", param_index, fold, 'weightedPrecision', wp FROM a
  UNION ALL SELECT run_id, estimator, n_features, "repeat", param_index, fold, 'weightedRecall', wr FROM a
  UNION ALL SELECT run_id, estimator, n_features, "repeat", param_index, fold, 'accuracy', acc FROM a
  UNION ALL SELECT run_id, estimator, n_features, "repeat", param_index, fold, 'f1', f1 FROM a
),
cv AS (
  SELECT run_id, estimator, n_features, "repeat", param_index, metric,
         CASE WHEN count(value) = count(*) THEN avg(value) END AS value,
         count(*)::INTEGER AS n_folds
  FROM fm
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY run_id, estimator, n_features, "repeat", metric
           ORDER BY value IS NULL,
                    CASE WHEN metric = 'falsePositiveRateByLabel' THEN round(value, 12) ELSE -round(value, 12) END,
                    param_index) AS rk
  FROM cv
),
best AS (
  SELECT run_id, estimator, n_features, "repeat", metric, param_index, value
  FROM ranked WHERE rk = 1
)
SELECT * FROM best
