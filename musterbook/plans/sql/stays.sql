SELECT ofndr_num, body_loc_cd, assgn_dt, end_dt
FROM ofndr_loc_hist
WHERE ofndr_num IS NOT NULL
  AND body_loc_cd IN (SELECT l.body_loc_cd FROM body_loc_cd l WHERE loc_typ_cd = 'C')
