SELECT ofndr_num, body_loc_cd, assgn_dt, end_dt
FROM ofndr_loc_hist
WHERE ofndr_num IN (SELECT r.ofndr_num FROM {roster} r)
