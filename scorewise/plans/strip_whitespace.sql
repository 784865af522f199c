-- List items with every white-space character, Unicode ones included, removed.
SELECT entry_id, regexp_replace(item, '[\t-\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g') AS item_clean FROM list_entries
