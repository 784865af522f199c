-- Files lying directly in a folder whose path ends with '/Monthly Extracts', with their bodies (empty when none).
SELECT file_name, file_url, time_created AS date, coalesce(content, ''::BLOB) AS content
FROM library_files
WHERE NOT is_folder AND folder_path LIKE '%/Monthly Extracts'
