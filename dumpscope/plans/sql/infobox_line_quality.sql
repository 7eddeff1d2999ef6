-- Per extract file: lines, NULL lines, blank lines, lines without an infobox, longest line.
WITH lines AS (
    SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM infobox_lines
)
SELECT file_name,
       count(*) AS lines,
       count(*) FILTER (WHERE line IS NULL) AS null_lines,
       count(*) FILTER (WHERE line IS NOT NULL AND regexp_matches(line, '^[\x00-\x20]*$')) AS blank_lines,
       count(*) FILTER (WHERE line IS NOT NULL AND NOT contains(line, '{{Infobox')) AS no_infobox,
       CAST(coalesce(max(length(line)), 0) AS BIGINT) AS max_chars
FROM lines GROUP BY file_name
