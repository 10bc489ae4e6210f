-- The report's feature text '(n) a, b, c' of every subset.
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
)
SELECT n_features, '(' || n_features::VARCHAR || ') ' || string_agg(feature, ', ' ORDER BY position) AS features
FROM sub GROUP BY n_features
