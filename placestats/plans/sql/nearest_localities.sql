-- The five nearest other localities of each, by great circle.
WITH d AS (
  SELECT place_id, place_name, radians(latitude) AS lat, radians(longitude) AS lon
  FROM (SELECT *, regexp_replace(place_type_id, '\s', '', 'g') AS t FROM places WHERE regexp_replace(place_type_id, '\s', '', 'g') IN ('7', '22')
        QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY place_url DESC, place_name DESC, t DESC, latitude DESC NULLS LAST,
                                   longitude DESC NULLS LAST) = 1)
  WHERE t = '7' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
), p AS (
  SELECT a.place_id, b.place_id AS near_id, b.place_name AS near_name, 2 * 6371.0 * asin(least(1.0, sqrt(
         sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) AS km
  FROM d a, d b WHERE a.place_id != b.place_id
)
SELECT place_id, (row_number() OVER (PARTITION BY place_id ORDER BY km, near_id))::INTEGER AS rank, near_id, near_name, km
FROM p QUALIFY rank <= 5
