-- Coverage counts per wiki of the extract file.
WITH lines AS (
    SELECT DISTINCT ON (l.file_name, l.line_no) l.file_name, l.line_no, l.line,
           coalesce(f.wiki, split_part(l.file_name, '-', 1)) AS wiki
    FROM infobox_lines l LEFT JOIN dump_files f ON f.file_name = l.file_name
), c AS (
    SELECT wiki, count(*) AS total,
           count(*) FILTER (WHERE regexp_matches(coalesce(line, ''),
               '\{\{Infobox\||\{\{Infoboxl[ \t\n\x0B\f\r][^A-Za-z0-9_+]')) AS without
    FROM lines GROUP BY wiki
)
SELECT wiki, label, CAST(n AS BIGINT) AS n FROM (
    SELECT wiki, 'Pages with Templates' AS label, total - without AS n FROM c
    UNION ALL SELECT wiki, 'Pages Without Templates', without FROM c
    UNION ALL SELECT wiki, 'Total Number of pages that have Infobox', total FROM c
) WHERE n > 0
