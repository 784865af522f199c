-- Rates to one decimal (exact rounding, ties to even), huge magnitudes in short exponent form; counts as plain integers.
SELECT measure_id,
       CASE WHEN value IS NULL OR isnan(value) OR isinf(value) THEN NULL
            WHEN abs(value) >= 1e16 THEN CAST(value AS VARCHAR)
            ELSE printf('%.1f', value) END AS value_text,
       CAST(patients AS VARCHAR) AS patients_text
FROM report_measures
