-- Photo table with the latest delivery of each photo id merged in.
WITH r AS (SELECT file_name, line_no, received_at, line, f[1] AS photo_id, f[2] AS owner, f[3] AS tags, f[4] AS date_taken, f[5] AS place_id,
       CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS accuracy
FROM (SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM photo_feed) WHERE len(f) >= 5),
latest AS (SELECT photo_id, owner, tags, date_taken, place_id, accuracy FROM (
  SELECT *, row_number() OVER (PARTITION BY photo_id ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn FROM r) WHERE rn = 1)
SELECT photo_id, owner, tags, date_taken, place_id, accuracy FROM photos WHERE photo_id NOT IN (SELECT photo_id FROM latest)
UNION ALL SELECT * FROM latest
