-- Length, null and NaN elements of every distinct profile.
SELECT DISTINCT profile_id,
       len(x)::INTEGER AS n_values,
       len(list_filter(x, lambda v: v IS NULL))::INTEGER AS n_null,
       len(list_filter(x, lambda v: isnan(v)))::INTEGER AS n_nan,
       (len(x) = 1000 AND len(list_filter(x, lambda v: v IS NULL)) = 0
        AND len(list_filter(x, lambda v: isnan(v))) = 0) AS valid
FROM profiles
