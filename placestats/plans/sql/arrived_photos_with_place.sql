-- Delivered photo records with the name and URL their place had when they arrived.
WITH ph AS (
  SELECT file_name, line_no, f[1] AS photo_id, f[5] AS place_id, received_at
  FROM (SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM photo_feed) WHERE len(f) >= 5
), pl AS (
  SELECT f[1] AS place_id, f[5] AS place_name, f[7] AS place_url, received_at AS valid_from
  FROM (SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM place_feed) WHERE len(f) >= 7
  QUALIFY row_number() OVER (PARTITION BY f[1], received_at ORDER BY file_name DESC, line_no DESC) = 1
), st AS (
  SELECT place_id, place_name, place_url FROM places
  QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY place_url DESC, place_name DESC) = 1
)
SELECT ph.file_name, ph.line_no, ph.photo_id, ph.place_id, ph.received_at,
       CASE WHEN pl.place_id IS NULL THEN st.place_name ELSE pl.place_name END,
       CASE WHEN pl.place_id IS NULL THEN st.place_url ELSE pl.place_url END, pl.valid_from
FROM ph ASOF LEFT JOIN pl ON ph.place_id = pl.place_id AND ph.received_at >= pl.valid_from
LEFT JOIN st ON ph.place_id = st.place_id
