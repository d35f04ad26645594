-- Place filter stage of report A.
SELECT place_id, place_name, regexp_replace(place_type_id, '\s', '', 'g') AS place_type_id
FROM places WHERE regexp_replace(place_type_id, '\s', '', 'g') IN ('7', '22')
