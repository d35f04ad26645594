-- Tags whose photo count grew most over the previous year.
WITH c AS (SELECT tag, year, count(DISTINCT rid) AS photo_count FROM (SELECT rid, year, unnest(tags) AS tag FROM (
  SELECT row_number() OVER () AS rid, year((CASE WHEN regexp_matches(ph.date_taken, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_strptime(substr(ph.date_taken, 1, 10), '%Y-%m-%d')) >= 1900 THEN try_strptime(substr(ph.date_taken, 1, 10), '%Y-%m-%d')::DATE END))::INTEGER AS year, list_filter(string_split(coalesce(ph.tags, ''), ' '), lambda x: x != '') AS tags FROM photos ph)
 WHERE year IS NOT NULL) GROUP BY 1, 2),
y AS (SELECT DISTINCT year((CASE WHEN regexp_matches(date_taken, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_strptime(substr(date_taken, 1, 10), '%Y-%m-%d')) >= 1900 THEN try_strptime(substr(date_taken, 1, 10), '%Y-%m-%d')::DATE END))::INTEGER AS year FROM photos WHERE (CASE WHEN regexp_matches(date_taken, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_strptime(substr(date_taken, 1, 10), '%Y-%m-%d')) >= 1900 THEN try_strptime(substr(date_taken, 1, 10), '%Y-%m-%d')::DATE END) IS NOT NULL),
p AS (SELECT tag, year + 1 AS year, photo_count AS prev_count FROM c WHERE photo_count >= 20),
g AS (SELECT p.year, p.tag, p.prev_count, coalesce(c.photo_count, 0) AS photo_count, coalesce(c.photo_count, 0) / p.prev_count AS growth
      FROM p JOIN y ON p.year = y.year LEFT JOIN c ON c.tag = p.tag AND c.year = p.year)
SELECT year, tag, prev_count, photo_count, growth FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY growth DESC, photo_count DESC, tag) AS rn FROM g) WHERE rn <= 20
