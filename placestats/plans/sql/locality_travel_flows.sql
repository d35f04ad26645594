-- Moves from one locality to another within a week, in each photographer's order.
WITH d AS (
  SELECT place_id, place_url, CASE WHEN t = '22' THEN regexp_replace(place_url, '/[^/]*$', '') ELSE place_url END AS locality_url,
         nullif(split_part(ltrim(place_url, '/'), '/', 1), '') AS country
  FROM (SELECT *, regexp_replace(place_type_id, '\s', '', 'g') AS t FROM places) WHERE t IN ('7', '22')
  QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY place_url DESC, place_name DESC, t DESC) = 1
), s AS (
  SELECT DISTINCT owner, CASE WHEN regexp_full_match(date_taken, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(replace(date_taken, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS taken, locality_url
  FROM photos JOIN d USING (place_id) WHERE owner != '' AND locality_url != ''
), m AS (
  SELECT owner, taken, locality_url, lead(locality_url) OVER w AS next_url, lead(taken) OVER w AS next_taken
  FROM s WHERE year(taken) >= 1900 WINDOW w AS (PARTITION BY owner ORDER BY taken, locality_url)
)
SELECT locality_url, next_url, count(*), count(DISTINCT owner) FROM m
WHERE next_url != locality_url AND next_taken <= taken + INTERVAL 7 DAY GROUP BY ALL
