-- Photo rows and owners per owner class.
SELECT cls AS owner_class, count(*) AS photo_count,
       (count(DISTINCT owner) + max(CASE WHEN owner IS NULL THEN 1 ELSE 0 END))::BIGINT AS owner_count
FROM (SELECT owner, CASE WHEN owner IS NULL THEN 'null' WHEN owner = '' THEN 'empty' WHEN length(owner) = 1 THEN 'short'
        WHEN contains(owner, ',') THEN 'comma' WHEN regexp_matches(owner, '\s') THEN 'space' ELSE 'ok' END AS cls FROM photos)
GROUP BY 1
