-- Locality URLs ranked by distinct photographers.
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
), v AS (
  SELECT ph.photo_id, d.place_url, d.locality_url, coalesce(ph.owner, '') AS owner, d.seg
  FROM photos ph JOIN d USING (place_id)
)
SELECT row_number() OVER (ORDER BY user_count DESC, photo_count DESC, locality_url) AS rank, locality_url, user_count, photo_count
FROM (SELECT locality_url, count(DISTINCT nullif(owner, '')) AS user_count, count(*) AS photo_count FROM v GROUP BY 1)
