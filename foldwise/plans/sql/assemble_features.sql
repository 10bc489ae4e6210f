-- Every row as (row_id, label, x): the features in table order, widened to double.
WITH cls AS (
  SELECT diagnosis, min(sample_id) AS first_row FROM spectra GROUP BY 1
),
enc AS (
  SELECT diagnosis,
         CASE WHEN first_row = (SELECT min(first_row) FROM cls) THEN 0.0 ELSE 1.0 END::DOUBLE AS label
  FROM cls
),
w AS (SELECT sample_id, diagnosis, list_value(*COLUMNS('mz_.*'))::DOUBLE[] AS x FROM spectra)
SELECT w.sample_id AS row_id, enc.label, w.x FROM w JOIN enc USING (diagnosis)
