-- Records of each dump file: split the file's text at every '</page>'; every
-- piece but the last that holds '<page>' gives the record from its first
-- '<page>' through the end tag.
WITH chunks AS (
    SELECT DISTINCT file_name, seq, content FROM dump_segments
), files AS (
    SELECT file_name, string_split(string_agg(content, '' ORDER BY seq), '</page>') AS pieces
    FROM chunks GROUP BY file_name
), pieces AS (
    SELECT file_name, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS i, len(pieces) AS n
    FROM files
)
SELECT file_name,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY i) AS BIGINT) AS record_no,
       substr(piece, instr(piece, '<page>')) || '</page>' AS xml
FROM pieces
WHERE i < n AND instr(piece, '<page>') > 0
