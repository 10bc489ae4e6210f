-- Rows per raw class (null its own value) and the number of non-null classes.
SELECT diagnosis AS raw_label, count(*)::BIGINT AS n_rows,
       (SELECT count(DISTINCT diagnosis) FROM spectra)::BIGINT AS n_classes
FROM spectra GROUP BY diagnosis
