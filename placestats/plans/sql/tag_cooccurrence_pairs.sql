-- Tag pairs on at least five photo rows.
WITH r AS (
  SELECT row_number() OVER () AS rid, list_distinct(list_filter(string_split(coalesce(tags, ''), ' '), lambda x: x != '')) AS t FROM photos
), o AS (SELECT rid, unnest(t) AS tag FROM r)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS photo_count FROM o a JOIN o b ON a.rid = b.rid AND a.tag < b.tag
GROUP BY 1, 2 HAVING count(*) >= 5
