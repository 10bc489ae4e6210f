-- Per feature: missing (null or NaN), negative and zero cells, range over
-- non-missing cells, and whether naive Bayes can use it.
WITH n AS (SELECT count(*) AS n FROM spectra),
c AS (UNPIVOT spectra ON COLUMNS('mz_.*') INTO NAME feature VALUE v),
f AS (
  SELECT column_name AS feature FROM information_schema.columns
  WHERE table_name = 'spectra' AND column_name NOT IN ('sample_id', 'diagnosis')
),
a AS (
  SELECT feature, count(*) AS present,
         count(*) FILTER (WHERE isnan(v)) AS nan,
         count(*) FILTER (WHERE v < 0) AS neg,
         count(*) FILTER (WHERE v = 0) AS zero,
         min(v::DOUBLE) FILTER (WHERE NOT isnan(v)) AS mn,
         max(v::DOUBLE) FILTER (WHERE NOT isnan(v)) AS mx
  FROM c GROUP BY feature
)
SELECT f.feature,
       (n.n - coalesce(a.present, 0) + coalesce(a.nan, 0))::BIGINT AS n_missing,
       coalesce(a.neg, 0)::BIGINT AS n_negative,
       coalesce(a.zero, 0)::BIGINT AS n_zero,
       a.mn AS min_value,
       a.mx AS max_value,
       (n.n - coalesce(a.present, 0) + coalesce(a.nan, 0)) = 0 AND coalesce(a.neg, 0) = 0 AS nb_ready
FROM f LEFT JOIN a USING (feature), n
