-- One bracket-markup bulleted list per report list, items by pos (NULL last) then entry_id, NULL items skipped.
SELECT report_id, list_name,
       '[UL]' || coalesce(string_agg('[LI]' || item || '[/LI]', '' ORDER BY pos NULLS LAST, entry_id), '') || '[/UL]' AS text
FROM list_entries GROUP BY report_id, list_name
