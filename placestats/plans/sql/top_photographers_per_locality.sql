-- Five most active photographers per locality.
WITH u AS (
  SELECT place_id, place_name, place_url, regexp_replace(place_type_id, '\s', '', 'g') AS t
  FROM places WHERE regexp_replace(place_type_id, '\s', '', 'g') IN ('7', '22')
), d AS (
  SELECT place_id, place_name, place_url, t,
         CASE WHEN t = '22' THEN regexp_replace(place_name, '^[^,]*, ?', '') ELSE place_name END AS locality,
         CASE WHEN t = '22' THEN regexp_replace(place_url, '/[^/]*$', '') ELSE place_url END AS locality_url,
         string_split(replace(lower(place_name), ' ', ''), ',') AS tok,
         string_split(regexp_replace(place_url, '^/+|/+$', '', 'g'), '/') AS seg
  FROM (SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY place_url DESC, place_name DESC, t DESC) AS rn FROM u)
  WHERE rn = 1
)
SELECT locality, rank::INTEGER AS rank, owner, photo_count FROM (
  SELECT d.locality, ph.owner, count(*) AS photo_count, row_number() OVER (PARTITION BY d.locality ORDER BY count(*) DESC, ph.owner) AS rank
  FROM photos ph JOIN d USING (place_id) WHERE ph.owner != '' GROUP BY 1, 2) WHERE rank <= 5
