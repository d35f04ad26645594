-- Photo counts and ranks of localities before and after a delivery is merged.
WITH pf AS (
  SELECT f[1] AS id, f[5] AS place_id FROM (SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM photo_feed)
  WHERE len(f) >= 5 QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1
), lf AS (
  SELECT f[1] AS place_id, f[5] AS place_name, f[6] AS place_type_id, f[7] AS place_url
  FROM (SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM place_feed)
  WHERE len(f) >= 7 QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1
), ph AS (
  SELECT 'before' AS side, place_id FROM photos
  UNION ALL SELECT 'after', place_id FROM photos WHERE photo_id NOT IN (SELECT id FROM pf)
  UNION ALL SELECT 'after', place_id FROM pf
), pl AS (
  SELECT 'before' AS side, place_id, place_name, place_type_id, place_url FROM places
  UNION ALL SELECT 'after', place_id, place_name, place_type_id, place_url FROM places WHERE place_id NOT IN (SELECT place_id FROM lf)
  UNION ALL SELECT 'after', * FROM lf
), d AS (
  SELECT side, place_id, CASE WHEN t = '22' THEN regexp_replace(place_url, '/[^/]*$', '') ELSE place_url END AS url
  FROM (SELECT *, regexp_replace(place_type_id, '\s', '', 'g') AS t FROM pl) WHERE t IN ('7', '22')
  QUALIFY row_number() OVER (PARTITION BY side, place_id ORDER BY place_url DESC, place_name DESC, t DESC) = 1
), c AS (
  SELECT side, url, count(*) AS n, row_number() OVER (PARTITION BY side ORDER BY count(*) DESC, url) AS r
  FROM ph JOIN d USING (side, place_id) GROUP BY side, url
)
SELECT url, coalesce(max(n) FILTER (side = 'before'), 0), coalesce(max(n) FILTER (side = 'after'), 0),
       max(r) FILTER (side = 'before'), max(r) FILTER (side = 'after')
FROM c GROUP BY url
