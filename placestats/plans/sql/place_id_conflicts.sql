-- Place ids with several distinct rows and the chosen version.
WITH v AS (SELECT DISTINCT * FROM places),
c AS (SELECT place_id, count(*) AS version_count FROM v GROUP BY 1 HAVING count(*) >= 2),
b AS (SELECT place_id, place_name, place_url FROM (
  SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY place_url DESC, place_name DESC, place_type_id DESC) AS rn FROM v) WHERE rn = 1)
SELECT c.place_id, version_count, b.place_name AS chosen_name, b.place_url AS chosen_url FROM c JOIN b USING (place_id)
