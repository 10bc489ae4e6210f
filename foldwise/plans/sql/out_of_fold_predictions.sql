-- Held-out naive Bayes (smoothing 1) predictions: each fold scored by the
-- closed-form model of the other folds over every feature.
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
class_n AS (SELECT k.k, f.label, count(*) AS n FROM k JOIN f ON f.fold <> k.k GROUP BY ALL),
tot AS (SELECT k, sum(n) AS nn FROM class_n GROUP BY k),
sums AS (
  SELECT k.k, f.label, c.feature, sum(c.v) AS s
  FROM k JOIN f ON f.fold <> k.k JOIN cells c ON c.row_id = f.row_id
  GROUP BY ALL
),
theta AS (
  SELECT k, label, feature,
         ln((s + 1) / (sum(s) OVER (PARTITION BY k, label) + (SELECT d FROM d))) AS lt
  FROM sums
),
prior AS (SELECT c.k, c.label, ln((c.n + 1) / (t.nn + 2)) AS lp FROM class_n c JOIN tot t USING (k)),
dots AS (
  SELECT f.row_id, f.fold, t.label AS cls, sum(c.v * t.lt) AS dot
  FROM f JOIN cells c ON c.row_id = f.row_id
  JOIN theta t ON t.k = f.fold AND t.feature = c.feature
  GROUP BY ALL
),
raw AS (
  SELECT f.row_id, f.fold, f.label,
         p0.lp + d0.dot AS raw0, p1.lp + d1.dot AS raw1
  FROM f
  JOIN dots d0 ON d0.row_id = f.row_id AND d0.cls = 0.0
  JOIN dots d1 ON d1.row_id = f.row_id AND d1.cls = 1.0
  JOIN prior p0 ON p0.k = f.fold AND p0.label = 0.0
  JOIN prior p1 ON p1.k = f.fold AND p1.label = 1.0
)
SELECT row_id, fold, label,
       (CASE WHEN raw1 > raw0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS prediction,
       raw1 AS score,
       1.0 / (1.0 + exp(least(raw0 - raw1, 700.0))) AS probability
FROM raw
