SELECT DISTINCT ofndr_num, bed_id,
       unnest(range(strt_dt, least(end_dt, {today}), INTERVAL 1 DAY))::DATE AS day
FROM dio_ofndr_bed
WHERE ofndr_num IS NOT NULL
