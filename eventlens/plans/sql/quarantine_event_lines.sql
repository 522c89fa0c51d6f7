SELECT file, line_no, text FROM event_lines
WHERE NOT coalesce(CASE WHEN json_valid(text) THEN json_type(TRY_CAST(text AS JSON)) = 'OBJECT' END, false)
