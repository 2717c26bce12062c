SELECT DISTINCT ofndr_num, lgl_stat_cd, stat_beg_dt,
       unnest(range(stat_beg_dt, least(stat_end_dt, {today}), INTERVAL 1 DAY))::DATE AS day
FROM ofndr_lgl_stat
