-- Monthly photos per locality with zero months.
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
  SELECT locality, month, count(*) AS n FROM (
    SELECT d.locality, date_trunc('month', (CASE WHEN regexp_matches(ph.date_taken, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_strptime(substr(ph.date_taken, 1, 10), '%Y-%m-%d')) >= 1900 THEN try_strptime(substr(ph.date_taken, 1, 10), '%Y-%m-%d')::DATE END))::DATE AS month FROM photos ph JOIN d USING (place_id))
  WHERE month IS NOT NULL GROUP BY 1, 2
), s AS (SELECT locality, min(month) AS f, max(month) AS l FROM c GROUP BY 1),
m AS (SELECT locality, unnest(generate_series(f::TIMESTAMP, l::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month FROM s)
SELECT m.locality, m.month, coalesce(c.n, 0) AS photo_count FROM m LEFT JOIN c USING (locality, month)
