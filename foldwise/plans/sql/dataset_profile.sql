-- Shape, missing cells (null or NaN features plus null labels) and class count.
WITH c AS (UNPIVOT spectra ON COLUMNS('mz_.*') INTO NAME feature VALUE v),
per AS (SELECT sample_id, count(*) AS present, count(*) FILTER (WHERE isnan(v)) AS nan FROM c GROUP BY 1),
d AS (
  SELECT count(*)::INTEGER AS nf FROM information_schema.columns
  WHERE table_name = 'spectra' AND column_name NOT IN ('sample_id', 'diagnosis')
),
r AS (
  SELECT (d.nf - coalesce(p.present, 0) + coalesce(p.nan, 0))
         + CASE WHEN s.diagnosis IS NULL THEN 1 ELSE 0 END AS miss
  FROM spectra s LEFT JOIN per p USING (sample_id), d
)
SELECT count(*)::BIGINT AS n_rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'spectra')::INTEGER AS n_columns,
       (SELECT nf FROM d) AS n_features,
       (SELECT count(DISTINCT diagnosis) FROM spectra)::BIGINT AS n_classes,
       coalesce(sum(miss), 0)::BIGINT AS n_missing_cells,
       (count(*) FILTER (WHERE miss > 0))::BIGINT AS rows_with_missing,
       coalesce(sum(miss), 0) > 0 AS any_missing
FROM r
