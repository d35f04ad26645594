-- Distinct photographers per locality and home country.
WITH d AS (
  SELECT place_id, place_url, CASE WHEN t = '22' THEN regexp_replace(place_url, '/[^/]*$', '') ELSE place_url END AS locality_url,
         nullif(split_part(ltrim(place_url, '/'), '/', 1), '') AS country
  FROM (SELECT *, regexp_replace(place_type_id, '\s', '', 'g') AS t FROM places) WHERE t IN ('7', '22')
  QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY place_url DESC, place_name DESC, t DESC) = 1
), j AS (
  SELECT owner, country, locality_url FROM photos JOIN d USING (place_id) WHERE owner != '' AND country IS NOT NULL
), home AS (
  SELECT owner, country AS home_country FROM (SELECT owner, country, count(*) AS n FROM j GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY owner ORDER BY n DESC, country) = 1
), c AS (
  SELECT locality_url, home_country, count(DISTINCT owner) AS users FROM j JOIN home USING (owner) GROUP BY ALL
), t AS (SELECT locality_url, count(DISTINCT owner) AS total FROM j GROUP BY ALL)
SELECT locality_url, home_country, users, users / total FROM c JOIN t USING (locality_url)
