-- Nearest URL ancestor with its own row.
WITH u AS (
  SELECT place_id, regexp_replace(place_url, '^/+|/+$', '', 'g') AS url FROM (
    SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY place_url DESC, place_name DESC, place_type_id DESC) AS rn FROM places)
  WHERE rn = 1 AND regexp_replace(place_url, '^/+|/+$', '', 'g') != ''
), idx AS (SELECT url, min(place_id) AS id FROM u GROUP BY 1),
c AS (
  SELECT place_id, (len(s) - i)::INTEGER AS depth, array_to_string(s[1:i], '/') AS cand
  FROM (SELECT place_id, string_split(url, '/') AS s FROM u), LATERAL (SELECT unnest(range(1, len(s))) AS i)
), m AS (SELECT c.place_id, c.depth, idx.id AS ancestor_id, idx.url AS ancestor_url FROM c JOIN idx ON c.cand = idx.url)
SELECT u.place_id, b.ancestor_id, b.ancestor_url, b.depth FROM u LEFT JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY depth) AS rn FROM m) WHERE rn = 1) b
ON u.place_id = b.place_id
