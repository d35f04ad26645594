-- Runs of three or more stops within a trip that two or more photographers made.
WITH d AS (
  SELECT place_id, place_url, CASE WHEN t = '22' THEN regexp_replace(place_url, '/[^/]*$', '') ELSE place_url END AS locality_url,
         nullif(split_part(ltrim(place_url, '/'), '/', 1), '') AS country
  FROM (SELECT *, regexp_replace(place_type_id, '\s', '', 'g') AS t FROM places) WHERE t IN ('7', '22')
  QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY place_url DESC, place_name DESC, t DESC) = 1
), s AS (
  SELECT DISTINCT owner, CASE WHEN regexp_full_match(date_taken, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(replace(date_taken, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS taken, locality_url
  FROM photos JOIN d USING (place_id) WHERE owner != '' AND locality_url != ''
), e AS (
  SELECT owner, taken, locality_url, lag(locality_url) OVER w AS before, coalesce(taken > lag(taken) OVER w + INTERVAL 7 DAY, true) AS new_trip
  FROM s WHERE year(taken) >= 1900 WINDOW w AS (PARTITION BY owner ORDER BY taken, locality_url)
), t AS (
  SELECT *, sum(new_trip::INT) OVER (PARTITION BY owner ORDER BY taken, locality_url) AS trip FROM e
), l AS (
  SELECT owner, list(locality_url ORDER BY taken, locality_url) AS stops FROM t WHERE new_trip OR before != locality_url GROUP BY owner, trip
), r AS (
  SELECT owner, stops[i:j] AS route FROM l, generate_series(1, len(stops)) a(i), generate_series(i + 2, len(stops)) b(j)
)
SELECT route, count(DISTINCT owner) FROM r GROUP BY route HAVING count(DISTINCT owner) >= 2
