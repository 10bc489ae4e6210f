-- Every row projected onto every drawn subset, values in drawn order.
WITH f AS (
  SELECT column_name AS feature,
         (row_number() OVER (ORDER BY ordinal_position) - 1)::INTEGER AS feature_index
  FROM information_schema.columns
  WHERE table_name = 'spectra' AND column_name NOT IN ('sample_id', 'diagnosis')
),
c AS (SELECT unnest([10, 50, 100, 500, 1000, 5000, 10000]) AS n),
ranked AS (
  SELECT n, feature, feature_index,
         row_number() OVER (PARTITION BY n ORDER BY md5('42:' || n::VARCHAR || ':' || feature), feature) - 1 AS position
  FROM f, c
),
sub AS (
  SELECT n::INTEGER AS n_features, position::INTEGER AS position, feature_index, feature
  FROM ranked WHERE position < n
),
cls AS (
  SELECT diagnosis, min(sample_id) AS first_row FROM spectra GROUP BY 1
),
enc AS (
  SELECT diagnosis,
         CASE WHEN first_row = (SELECT min(first_row) FROM cls) THEN 0.0 ELSE 1.0 END::DOUBLE AS label
  FROM cls
),
w AS (SELECT sample_id, diagnosis, list_value(*COLUMNS('mz_.*'))::DOUBLE[] AS x FROM spectra),
idx AS (SELECT n_features, list(feature_index ORDER BY position) AS ix FROM sub GROUP BY n_features)
SELECT idx.n_features, w.sample_id AS row_id, enc.label,
       list_transform(idx.ix, lambda i: w.x[i + 1]) AS x
FROM w JOIN enc USING (diagnosis), idx
