-- Photos without a usable place row, with the reason.
WITH st AS (SELECT place_id, bool_or(regexp_replace(place_type_id, '\s', '', 'g') IN ('7', '22')) AS usable FROM places GROUP BY 1)
SELECT ph.photo_id, ph.owner, ph.place_id,
       CASE WHEN trim(ph.place_id) = '' THEN 'empty' WHEN st.usable IS NULL THEN 'not_found' ELSE 'other_type' END AS reason
FROM photos ph LEFT JOIN st ON ph.place_id = st.place_id WHERE st.usable IS NULL OR NOT st.usable
