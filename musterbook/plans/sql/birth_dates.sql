SELECT ofndr_num, dob
FROM ofndr_dob
JOIN ofndr_name USING (name_id)
WHERE ofndr_num IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ofndr_num ORDER BY dob_typ_cd IS DISTINCT FROM 'D', name_id, dob NULLS FIRST
) = 1
