SELECT DISTINCT ofndr_num, body_loc_desc, race_cd, sex, lgl_stat_cd, dob, assgn_dt
FROM ofndr_loc_hist
JOIN body_loc_cd l USING (body_loc_cd)
JOIN ofndr USING (ofndr_num)
JOIN {birth_dates} USING (ofndr_num)
LEFT JOIN (
    SELECT * FROM ofndr_lgl_stat
    WHERE stat_beg_dt <= {as_of} AND {as_of} < coalesce(stat_end_dt, {today})
) USING (ofndr_num)
WHERE loc_typ_cd = 'C' AND assgn_dt <= {as_of} AND {as_of} < coalesce(end_dt, {today})
