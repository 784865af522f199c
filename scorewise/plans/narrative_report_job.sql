-- Each report list as bracket markup, rendered to HTML, and in its plain newline form.
WITH lists AS (
  SELECT report_id, list_name,
         '[UL]' || coalesce(string_agg('[LI]' || item || '[/LI]', '' ORDER BY pos NULLS LAST, entry_id), '') || '[/UL]' AS markup,
         coalesce(string_agg(item || '[NL][NL]', '' ORDER BY pos NULLS LAST, entry_id), '') AS plain
  FROM list_entries GROUP BY report_id, list_name),
found AS (SELECT *, regexp_extract_all(markup, '\[([^\n]+?)\]', 1) AS tokens FROM lists),
step1 AS (SELECT *, CASE WHEN list_contains(tokens, 'UL') THEN replace(markup, '[UL]', '<ul>') ELSE markup END AS t1 FROM found),
step2 AS (SELECT *, CASE WHEN list_contains(tokens, '/UL') THEN replace(t1, '[/UL]', '</ul>') ELSE t1 END AS t2 FROM step1),
step3 AS (SELECT *, CASE WHEN list_contains(tokens, 'LI') THEN replace(t2, '[LI]', '<li>') ELSE t2 END AS t3 FROM step2),
step4 AS (SELECT *, CASE WHEN list_contains(tokens, '/LI') THEN replace(t3, '[/LI]', '</li>') ELSE t3 END AS t4 FROM step3),
step5 AS (SELECT *, CASE WHEN list_contains(tokens, 'BOLD') THEN replace(t4, '[BOLD]', '<span style="font-weight:bold">') ELSE t4 END AS t5 FROM step4),
step6 AS (SELECT *, CASE WHEN list_contains(tokens, 'NL') THEN replace(t5, '[NL]', '<br/> ') ELSE t5 END AS t6 FROM step5),
step7 AS (SELECT *, CASE WHEN list_contains(tokens, '/BOLD') THEN replace(t6, '[/BOLD]', '</span> ') ELSE t6 END AS t7 FROM step6)
SELECT report_id, list_name, markup, t7 AS html, plain FROM step7
