-- Lines with a named infobox, lines with a nameless one, and all lines.
WITH lines AS (
    SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM infobox_lines
), c AS (
    SELECT count(*) AS total,
           count(*) FILTER (WHERE regexp_matches(coalesce(line, ''),
               '\{\{Infobox\||\{\{Infoboxl[ \t\n\x0B\f\r][^A-Za-z0-9_+]')) AS without
    FROM lines
)
SELECT label, CAST(n AS BIGINT) AS n FROM (
    SELECT 'Pages with Templates' AS label, total - without AS n FROM c
    UNION ALL SELECT 'Pages Without Templates', without FROM c
    UNION ALL SELECT 'Total Number of pages that have Infobox', total FROM c
) WHERE n > 0
