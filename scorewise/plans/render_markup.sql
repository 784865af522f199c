-- Narratives rendered to HTML for channel exactly 'HTML': each known token found by the bracket scan is
-- replaced at every occurrence; other channels keep the template.
WITH found AS (
  SELECT narrative_id, channel, template, regexp_extract_all(template, '\[([^\n]+?)\]', 1) AS tokens
  FROM narratives),
step1 AS (SELECT *, CASE WHEN list_contains(tokens, 'UL') THEN replace(template, '[UL]', '<ul>') ELSE template END AS t1 FROM found),
step2 AS (SELECT *, CASE WHEN list_contains(tokens, '/UL') THEN replace(t1, '[/UL]', '</ul>') ELSE t1 END AS t2 FROM step1),
step3 AS (SELECT *, CASE WHEN list_contains(tokens, 'LI') THEN replace(t2, '[LI]', '<li>') ELSE t2 END AS t3 FROM step2),
step4 AS (SELECT *, CASE WHEN list_contains(tokens, '/LI') THEN replace(t3, '[/LI]', '</li>') ELSE t3 END AS t4 FROM step3),
step5 AS (SELECT *, CASE WHEN list_contains(tokens, 'BOLD') THEN replace(t4, '[BOLD]', '<span style="font-weight:bold">') ELSE t4 END AS t5 FROM step4),
step6 AS (SELECT *, CASE WHEN list_contains(tokens, 'NL') THEN replace(t5, '[NL]', '<br/> ') ELSE t5 END AS t6 FROM step5),
step7 AS (SELECT *, CASE WHEN list_contains(tokens, '/BOLD') THEN replace(t6, '[/BOLD]', '</span> ') ELSE t6 END AS t7 FROM step6)
SELECT narrative_id, channel, CASE WHEN channel = 'HTML' THEN t7 ELSE template END AS rendered FROM step7
