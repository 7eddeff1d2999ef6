-- Delivered files against the manifest.
WITH seg AS (
    SELECT file_name, count(*) AS rows_, count(DISTINCT seq) AS delivered, max(seq) + 1 AS expected
    FROM dump_segments GROUP BY file_name
), lin AS (
    SELECT file_name, count(*) AS rows_, count(DISTINCT line_no) AS delivered, max(line_no) AS expected
    FROM infobox_lines GROUP BY file_name
), names AS (
    SELECT file_name FROM dump_files UNION SELECT file_name FROM seg UNION SELECT file_name FROM lin
), j AS (
    SELECT n.file_name,
           coalesce(f.kind, CASE WHEN s.file_name IS NOT NULL THEN 'pages' WHEN l.file_name IS NOT NULL THEN 'infobox' END) AS kind,
           f.declared_rows, f.file_name IS NOT NULL AS listed, s.rows_ AS s_rows, s.delivered AS s_del, s.expected AS s_exp,
           l.rows_ AS l_rows, l.delivered AS l_del, l.expected AS l_exp
    FROM names n
    LEFT JOIN dump_files f ON f.file_name = n.file_name
    LEFT JOIN seg s ON s.file_name = n.file_name
    LEFT JOIN lin l ON l.file_name = n.file_name
), k AS (
    SELECT file_name, kind, declared_rows, listed,
           CAST(coalesce(CASE WHEN kind = 'pages' THEN s_del ELSE l_del END, 0) AS BIGINT) AS delivered_rows,
           CAST(coalesce(CASE WHEN kind = 'pages' THEN s_rows ELSE l_rows END, 0) AS BIGINT) AS data_rows,
           CASE WHEN kind = 'pages' THEN s_exp ELSE l_exp END AS expected
    FROM j
)
SELECT file_name, kind, declared_rows, delivered_rows, data_rows - delivered_rows AS repeated_rows,
       CASE WHEN delivered_rows = 0 THEN 'not_delivered'
            WHEN NOT listed THEN 'unlisted'
            WHEN coalesce(delivered_rows < declared_rows, false) OR coalesce(expected > delivered_rows, false) THEN 'incomplete'
            WHEN declared_rows IS NULL THEN 'unknown_size'
            WHEN delivered_rows > declared_rows THEN 'excess'
            ELSE 'complete' END AS status
FROM k
