WITH files AS (
    SELECT folder_path, file_url, string_split(decode(content), chr(10)) AS lines
    FROM library_files WHERE NOT is_folder AND folder_path LIKE '%/Monthly Extracts' AND octet_length(content) > 0
), lines AS (
    SELECT folder_path, file_url, regexp_replace(unnest(lines[2:]), '\r$', '') AS line FROM files
), fields AS (
    SELECT folder_path, file_url, string_split(line, ',') AS f FROM lines
    WHERE regexp_full_match(line, '[0-9]{1,9},[0-9]{4}-(0[1-9]|1[0-2]),[0-9]{1,9},[0-9]{1,9}')
)
SELECT folder_path, CAST(f[1] AS BIGINT) AS ward, f[2] AS month, count(DISTINCT file_url) AS files,
       CAST(sum(CAST(f[3] AS BIGINT)) AS BIGINT) AS discharges, CAST(sum(CAST(f[4] AS BIGINT)) AS BIGINT) AS readmissions,
       CAST(sum(CAST(f[4] AS BIGINT)) AS DOUBLE) / nullif(sum(CAST(f[3] AS BIGINT)), 0) AS readmission_rate
FROM fields GROUP BY ALL
