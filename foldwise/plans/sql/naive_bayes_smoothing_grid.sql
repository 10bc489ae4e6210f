-- Naive Bayes cross-validated over smoothing 0.1, 1 and 10: fold means of the
-- six metrics per map, and the winning map per metric.
WITH cls AS (
  SELECT diagnosis, min(sample_id) AS first_row FROM spectra GROUP BY 1
),
enc AS (
  SELECT diagnosis,
         CASE WHEN first_row = (SELECT min(first_row) FROM cls) THEN 0.0 ELSE 1.0 END::DOUBLE AS label
  FROM cls
),
l AS (SELECT sample_id AS row_id, label FROM spectra JOIN enc USING (diagnosis)),
f AS (
  SELECT row_id, label,
         ((row_number() OVER (PARTITION BY label ORDER BY md5('42:0:' || row_id::VARCHAR), row_id) - 1) % 5)::INTEGER AS fold
  FROM l
),
cells AS (
  SELECT c.sample_id AS row_id, c.feature, c.v::DOUBLE AS v
  FROM (UNPIVOT spectra ON COLUMNS('mz_.*') INTO NAME feature VALUE v) c
),
d AS (SELECT count(DISTINCT feature)::DOUBLE AS d FROM cells),
k AS (SELECT range::INTEGER AS k FROM range(5)),
g AS (SELECT * FROM (VALUES (0, 0.1), (1, 1.0), (2, 10.0)) t(param_index, a)),
class_n AS (SELECT k.k, f.label, count(*) AS n FROM k JOIN f ON f.fold <> k.k GROUP BY ALL),
tot AS (SELECT k, sum(n) AS nn FROM class_n GROUP BY k),
sums AS (
  SELECT k.k, f.label, c.feature, sum(c.v) AS s
  FROM k JOIN f ON f.fold <> k.k JOIN cells c ON c.row_id = f.row_id
  GROUP BY ALL
),
theta AS (
  SELECT g.param_index, k, label, feature,
         ln((s + g.a) / (sum(s) OVER (PARTITION BY g.param_index, k, label) + (SELECT d FROM d) * g.a)) AS lt
  FROM sums, g
),
prior AS (
  SELECT g.param_index, c.k, c.label, ln((c.n + g.a) / (t.nn + 2 * g.a)) AS lp
  FROM class_n c JOIN tot t USING (k), g
),
dots AS (
  SELECT t.param_index, f.row_id, f.fold, t.label AS cls, sum(c.v * t.lt) AS dot
  FROM f JOIN cells c ON c.row_id = f.row_id
  JOIN theta t ON t.k = f.fold AND t.feature = c.feature
  GROUP BY ALL
),
raw AS (
  SELECT d0.param_index, f.row_id, f.fold, f.label,
         p0.lp + d0.dot AS raw0, p1.lp + d1.dot AS raw1
  FROM f
  JOIN dots d0 ON d0.row_id = f.row_id AND d0.cls = 0.0
  JOIN dots d1 ON d1.row_id = f.row_id AND d1.cls = 1.0 AND d1.param_index = d0.param_index
  JOIN prior p0 ON p0.k = f.fold AND p0.label = 0.0 AND p0.param_index = d0.param_index
  JOIN prior p1 ON p1.k = f.fold AND p1.label = 1.0 AND p1.param_index = d0.param_index
),
pr AS (
  SELECT param_index, fold, label, CASE WHEN raw1 > raw0 THEN 1.0 ELSE 0.0 END AS prediction, raw1 AS score FROM raw
),
s AS (
  SELECT param_index, fold,
         count(*)::DOUBLE AS n,
         count(*) FILTER (WHERE label = 0)::DOUBLE AS n0,
         count(*) FILTER (WHERE label = 1)::DOUBLE AS n1,
         count(*) FILTER (WHERE prediction = 0)::DOUBLE AS p0,
         count(*) FILTER (WHERE prediction = 1)::DOUBLE AS p1,
         count(*) FILTER (WHERE label = 0 AND prediction = 0)::DOUBLE AS tp0,
         count(*) FILTER (WHERE label = 1 AND prediction = 1)::DOUBLE AS tp1
  FROM pr GROUP BY ALL
),
pairs AS (
  SELECT a.param_index, a.fold,
         sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS wins
  FROM pr a JOIN pr b ON a.param_index = b.param_index AND a.fold = b.fold AND a.label = 1 AND b.label = 0
  GROUP BY ALL
),
m AS (
  SELECT param_index, fold,
         CASE WHEN n1 > 0 AND n0 > 0 THEN coalesce(wins, 0) / (n1 * n0) END AS auc,
         CASE WHEN n - n0 > 0 THEN (p0 - tp0) / (n - n0) END AS fpr,
         CASE WHEN n0 > 0 THEN (n0 / n) * CASE WHEN p0 > 0 THEN tp0 / p0 ELSE 0 END ELSE 0 END
       + CASE WHEN n1 > 0 THEN (n1 / n) * CASE WHEN p1 > 0 THEN tp1 / p1 ELSE 0 END ELSE 0 END AS wp,
         (tp0 + tp1) / n AS wr,
         (tp0 + tp1) / n AS acc,
         CASE WHEN n0 > 0 THEN (n0 / n) * 2 * tp0 / (n0 + p0) ELSE 0 END
       + CASE WHEN n1 > 0 THEN (n1 / n) * 2 * tp1 / (n1 + p1) ELSE 0 END AS f1
  FROM s LEFT JOIN pairs USING (param_index, fold)
),
long AS (
  SELECT param_index, fold, 'areaUnderROC' AS metric, auc AS value FROM m
  UNION ALL SELECT param_index, fold, 'falsePositiveRateByLabel', fpr FROM m
  UNION ALL SELECT param_index, fold, 'weightedPrecision', wp FROM m
  UNION ALL SELECT param_index, fold, 'weightedRecall', wr FROM m
  UNION ALL SELECT param_index, fold, 'accuracy', acc FROM m
  UNION ALL SELECT param_index, fold, 'f1', f1 FROM m
),
cv AS (
  SELECT param_index, metric, CASE WHEN count(value) = count(*) THEN avg(value) END AS value
  FROM long GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY metric
           ORDER BY value IS NULL,
                    CASE WHEN metric = 'falsePositiveRateByLabel' THEN round(value, 12) ELSE -round(value, 12) END,
                    param_index) AS rk
  FROM cv
)
SELECT r.param_index::INTEGER AS param_index, r.metric, g.a::DOUBLE AS smoothing, r.value, r.rk = 1 AS best
FROM ranked r JOIN g USING (param_index)
