-- Stratified folds: within each label, order by md5('42:0:<row_id>') then row_id; fold = (rank - 1) mod 5.
WITH cls AS (
  SELECT diagnosis, min(sample_id) AS first_row, count(*) AS n_rows FROM spectra GROUP BY 1
),
enc AS (
  SELECT diagnosis, first_row, n_rows,
         CASE WHEN first_row = (SELECT min(first_row) FROM cls) THEN 0.0 ELSE 1.0 END::DOUBLE AS label
  FROM cls
),
l AS (SELECT sample_id AS row_id, label FROM spectra JOIN enc USING (diagnosis)),
f AS (
  SELECT row_id, label,
         ((row_number() OVER (PARTITION BY label ORDER BY md5('42:0:' || row_id::VARCHAR), row_id) - 1) % 5)::INTEGER AS fold
  FROM l
)
SELECT row_id, label, fold FROM f
