-- Features of the wide table in table order.
WITH f AS (
  SELECT column_name AS feature,
         (row_number() OVER (ORDER BY ordinal_position) - 1)::INTEGER AS feature_index
  FROM information_schema.columns
  WHERE table_name = 'spectra' AND column_name NOT IN ('sample_id', 'diagnosis')
)
SELECT feature_index AS position, feature FROM f
