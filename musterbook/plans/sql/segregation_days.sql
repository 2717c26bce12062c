SELECT DISTINCT ofndr_num, ad_seg_id,
       unnest(range(begin_dt, least(end_dt, {today}), INTERVAL 1 DAY))::DATE AS day
FROM ad_seg
WHERE ofndr_num IS NOT NULL
