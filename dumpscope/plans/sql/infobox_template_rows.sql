-- Title and template of every distinct line naming a template, with the file's wiki.
WITH lines AS (
    SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line
    FROM infobox_lines WHERE line IS NOT NULL
), m AS (
    SELECT file_name, line_no,
           regexp_extract(line, '(?s)^(.*?),"?\{\{Infobox[ \t\n\x0B\f\r+]([A-Za-z0-9_ \t\n\x0B\f\r]+)', 1) AS t,
           regexp_extract(line, '(?s)^(.*?),"?\{\{Infobox[ \t\n\x0B\f\r+]([A-Za-z0-9_ \t\n\x0B\f\r]+)', 2) AS n
    FROM lines
    WHERE regexp_matches(line, '(?s)^(.*?),"?\{\{Infobox[ \t\n\x0B\f\r+]([A-Za-z0-9_ \t\n\x0B\f\r]+)')
)
SELECT m.file_name, m.line_no,
       coalesce(f.wiki, split_part(m.file_name, '-', 1)) AS wiki,
       regexp_replace(t, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title,
       regexp_replace(n, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS template
FROM m LEFT JOIN dump_files f ON f.file_name = m.file_name
