-- Rows of encoded class 1.0.
WITH cls AS (
  SELECT diagnosis, min(sample_id) AS first_row, count(*) AS n_rows FROM spectra GROUP BY 1
),
enc AS (
  SELECT diagnosis, first_row, n_rows,
         CASE WHEN first_row = (SELECT min(first_row) FROM cls) THEN 0.0 ELSE 1.0 END::DOUBLE AS label
  FROM cls
),
l AS (SELECT sample_id AS row_id, label FROM spectra JOIN enc USING (diagnosis))
SELECT row_id, label FROM l WHERE label = 1.0
