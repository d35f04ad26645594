-- Uses and photos per tag and year.
SELECT tag, year, count(*) AS tag_count, count(DISTINCT rid) AS photo_count FROM (SELECT rid, year, unnest(tags) AS tag FROM (
  SELECT row_number() OVER () AS rid, year((CASE WHEN regexp_matches(ph.date_taken, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_strptime(substr(ph.date_taken, 1, 10), '%Y-%m-%d')) >= 1900 THEN try_strptime(substr(ph.date_taken, 1, 10), '%Y-%m-%d')::DATE END))::INTEGER AS year, list_filter(string_split(coalesce(ph.tags, ''), ' '), lambda x: x != '') AS tags FROM photos ph)
 WHERE year IS NOT NULL) GROUP BY 1, 2
