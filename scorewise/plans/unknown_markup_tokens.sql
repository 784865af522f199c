-- Occurrences of each markup token that the narrative's channel cannot replace (HTML knows seven tokens).
WITH found AS (
  SELECT channel, unnest(regexp_extract_all(template, '\[([^\n]+?)\]', 1)) AS token
  FROM narratives WHERE template IS NOT NULL)
SELECT token, CAST(count(*) AS BIGINT) AS n
FROM found
WHERE channel IS DISTINCT FROM 'HTML' OR token NOT IN ('UL', '/UL', 'LI', '/LI', 'BOLD', 'NL', '/BOLD')
GROUP BY token
