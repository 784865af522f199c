-- Measures under 1000 truncated to integers; larger ones divided by 1000 up to five times, one decimal and a suffix.
SELECT measure_id, value,
       CASE WHEN value IS NULL OR isnan(value) OR isinf(value) THEN NULL
            WHEN value < 1000 THEN CAST(CAST(trunc(value) AS HUGEINT) AS VARCHAR)
            WHEN value / 1000.0 < 1000 THEN printf('%.1fK', value / 1000.0)
            WHEN value / 1000.0 / 1000.0 < 1000 THEN printf('%.1fM', value / 1000.0 / 1000.0)
            WHEN value / 1000.0 / 1000.0 / 1000.0 < 1000 THEN printf('%.1fB', value / 1000.0 / 1000.0 / 1000.0)
            WHEN value / 1000.0 / 1000.0 / 1000.0 / 1000.0 < 1000
                 THEN printf('%.1fT', value / 1000.0 / 1000.0 / 1000.0 / 1000.0)
            ELSE printf('%.1fP', value / 1000.0 / 1000.0 / 1000.0 / 1000.0 / 1000.0) END AS abbreviated
FROM report_measures
