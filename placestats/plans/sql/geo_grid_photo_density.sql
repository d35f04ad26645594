-- Photos per one-degree grid cell.
WITH u AS (
  SELECT place_id, place_name, place_url, latitude, longitude, regexp_replace(place_type_id, '\s', '', 'g') AS t
  FROM places WHERE regexp_replace(place_type_id, '\s', '', 'g') IN ('7', '22')
), d AS (
  SELECT place_id, place_name, place_url, t, latitude, longitude,
         CASE WHEN t = '22' THEN regexp_replace(place_name, '^[^,]*, ?', '') ELSE place_name END AS locality,
         CASE WHEN t = '22' THEN regexp_replace(place_url, '/[^/]*$', '') ELSE place_url END AS locality_url,
         string_split(replace(lower(place_name), ' ', ''), ',') AS tok,
         string_split(regexp_replace(place_url, '^/+|/+$', '', 'g'), '/') AS seg
  FROM (SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY place_url DESC, place_name DESC, t DESC, latitude DESC, longitude DESC) AS rn FROM u)
  WHERE rn = 1
)
SELECT floor(d.latitude)::INTEGER AS cell_lat, floor(d.longitude)::INTEGER AS cell_lon, count(*) AS photo_count,
       count(DISTINCT CASE WHEN ph.owner != '' THEN ph.owner END) AS user_count, count(DISTINCT d.place_id) AS place_count
FROM photos ph JOIN (SELECT * FROM d WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)) d USING (place_id) GROUP BY 1, 2
