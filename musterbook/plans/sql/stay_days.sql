SELECT DISTINCT ofndr_num, body_loc_cd, assgn_dt,
       unnest(range(assgn_dt, least(end_dt, {today}), INTERVAL 1 DAY))::DATE AS day
FROM {stays}
