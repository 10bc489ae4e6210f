-- Multinomial naive Bayes on every row with smoothing 1:
-- log_prior = ln((n_c + a) / (N + 2a)), log_theta = ln((S_cj + a) / (sum_j S_cj + d a)).
WITH cls AS (
  SELECT diagnosis, min(sample_id) AS first_row, count(*) AS n FROM spectra GROUP BY 1
),
enc AS (
  SELECT diagnosis, n,
         CASE WHEN first_row = (SELECT min(first_row) FROM cls) THEN 0.0 ELSE 1.0 END::DOUBLE AS label
  FROM cls
),
cells AS (UNPIVOT spectra ON COLUMNS('mz_.*') INTO NAME feature VALUE v),
s AS (
  SELECT e.label, c.feature, sum(c.v::DOUBLE) AS s
  FROM cells c JOIN enc e USING (diagnosis) GROUP BY ALL
),
g AS (SELECT * FROM (VALUES (0, 1.0)) t(param_index, smoothing)),
d AS (SELECT count(DISTINCT feature)::DOUBLE AS d FROM s),
nn AS (SELECT sum(n)::DOUBLE AS nn FROM enc)
SELECT s.label, s.feature,
       ln((e.n + g.smoothing) / (nn.nn + 2 * g.smoothing)) AS log_prior,
       ln((s.s + g.smoothing)
          / (sum(s.s) OVER (PARTITION BY g.param_index, s.label) + d.d * g.smoothing)) AS log_theta
FROM s JOIN enc e USING (label), g, d, nn
