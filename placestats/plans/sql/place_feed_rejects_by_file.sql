-- Unreadable place lines per file and reason.
WITH l AS (
  SELECT file_name, regexp_replace(line, '\t+$', '') AS line FROM place_feed
), r AS (
  SELECT file_name, CASE WHEN line = '' THEN 'empty' WHEN len(string_split(line, chr(9))) < 7 THEN 'short' END AS reason FROM l
)
SELECT r.file_name, r.reason, count(*), any_value(t.n), count(*) / any_value(t.n)
FROM r JOIN (SELECT file_name, count(*) AS n FROM l GROUP BY 1) t USING (file_name) WHERE reason IS NOT NULL GROUP BY 1, 2
