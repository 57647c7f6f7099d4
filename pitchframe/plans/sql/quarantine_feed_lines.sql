-- The bad feed lines.
-- uses: checked_lines
SELECT file_name, line_no, reason, length(line_text)::INT AS line_chars FROM checked_lines WHERE reason IS NOT NULL
