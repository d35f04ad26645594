-- Photo ids with two or more rows.
SELECT photo_id, row_count, version_count, CASE WHEN version_count = 1 THEN 'exact' ELSE 'conflict' END AS kind FROM (
  SELECT photo_id, sum(n)::BIGINT AS row_count, count(*) AS version_count
  FROM (SELECT photo_id, owner, tags, date_taken, place_id, accuracy, count(*) AS n FROM photos GROUP BY ALL) GROUP BY 1)
WHERE row_count >= 2
