-- Each photographer's most photographed locality.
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
), c AS (
  SELECT ph.owner, d.locality_url, count(*) AS n FROM photos ph LEFT JOIN d USING (place_id) WHERE ph.owner != '' GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY owner ORDER BY n DESC, locality_url) AS rn FROM c WHERE locality_url != ''
)
SELECT r.owner, r.locality_url, r.n, t.total, r.n / t.total
FROM r JOIN (SELECT owner, sum(n)::BIGINT AS total FROM c GROUP BY 1) t USING (owner) WHERE rn = 1
