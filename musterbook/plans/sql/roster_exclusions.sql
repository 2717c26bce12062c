SELECT *
FROM (
    SELECT ofndr_num,
           CASE
               WHEN count(l.body_loc_cd) = 0 THEN 'unknown_location'
               WHEN count(*) FILTER (loc_typ_cd = 'C') = 0 THEN 'not_a_facility'
               WHEN count(p.ofndr_num) = 0 THEN 'no_person_record'
               WHEN count(b.ofndr_num) = 0 THEN 'no_birth_record'
           END AS reason,
           max(assgn_dt) AS latest_assgn_dt
    FROM ofndr_loc_hist h
    LEFT JOIN body_loc_cd l USING (body_loc_cd)
    LEFT JOIN ofndr p USING (ofndr_num)
    LEFT JOIN {birth_dates} b USING (ofndr_num)
    WHERE ofndr_num IS NOT NULL AND assgn_dt <= {as_of} AND {as_of} < coalesce(end_dt, {today})
    GROUP BY ofndr_num
)
WHERE reason IS NOT NULL
