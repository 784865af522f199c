-- One text per report list with every item followed by two newline tokens.
SELECT report_id, list_name,
       coalesce(string_agg(item || '[NL][NL]', '' ORDER BY pos NULLS LAST, entry_id), '') AS text
FROM list_entries GROUP BY report_id, list_name
