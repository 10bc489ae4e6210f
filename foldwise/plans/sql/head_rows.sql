-- The 25 rows with the lowest sample id, features in table order as doubles.
SELECT sample_id, diagnosis, list_value(*COLUMNS('mz_.*'))::DOUBLE[] AS x
FROM spectra
ORDER BY sample_id
LIMIT 25
