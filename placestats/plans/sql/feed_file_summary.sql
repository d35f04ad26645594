-- Ingestion monitor per delivered photo file.
WITH rows AS (
  SELECT *, len(string_split(regexp_replace(line, '\t+$', ''), chr(9))) >= 5 AS rec, split_part(line, chr(9), 1) AS pid FROM photo_feed
), fl AS (
  SELECT *, rec AND row_number() OVER (PARTITION BY line ORDER BY received_at, file_name, line_no) > 1 AS rep FROM rows
)
SELECT file_name, count(*) AS line_count, count(*) FILTER (WHERE rec) AS record_count, count(*) FILTER (WHERE NOT rec) AS reject_count,
       count(*) FILTER (WHERE rec AND pid IN (SELECT photo_id FROM photos)) AS update_count,
       count(*) FILTER (WHERE rep) AS repeat_count, min(received_at) AS first_received, max(received_at) AS last_received
FROM fl GROUP BY 1
