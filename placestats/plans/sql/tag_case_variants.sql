-- Tags differing only in case.
SELECT lower(tag) AS tag_lower, list(tag ORDER BY tag) AS variants, sum(n)::BIGINT AS tag_count FROM (
  SELECT tag, count(*) AS n FROM (SELECT unnest(list_filter(string_split(coalesce(ph.tags, ''), ' '), lambda x: x != '')) AS tag FROM photos ph) GROUP BY 1)
GROUP BY 1 HAVING count(*) >= 2
