SELECT ofndr_num, body_loc_cd, body_loc_desc, assgn_dt, end_dt
FROM ofndr_loc_hist
JOIN body_loc_cd l USING (body_loc_cd)
WHERE loc_typ_cd = 'C' AND assgn_dt > last_day({as_of} - INTERVAL 12 MONTH) AND assgn_dt <= {as_of}
