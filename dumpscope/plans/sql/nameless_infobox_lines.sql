-- Non-NULL lines whose infobox names no template.
SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line
FROM infobox_lines
WHERE line IS NOT NULL
  AND regexp_matches(line, '\{\{Infobox\||\{\{Infoboxl[ \t\n\x0B\f\r][^A-Za-z0-9_+]')
