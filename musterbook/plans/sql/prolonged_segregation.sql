SELECT ofndr_num, min(day) AS run_start, max(day) + 1 AS run_end, count(DISTINCT day) AS days,
       count(DISTINCT ad_seg_id) AS episodes, run_end = {today} AS ongoing
FROM (
    SELECT *, day - (dense_rank() OVER (PARTITION BY ofndr_num ORDER BY day))::INT AS run
    FROM {segregation_days}
)
GROUP BY ofndr_num, run
HAVING count(DISTINCT day) > 15
