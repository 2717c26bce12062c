SELECT ofndr_num, min(day) AS spell_start, max(day) + 1 AS spell_end, count(DISTINCT day) AS days,
       spell_end = {today} AS ongoing, count(DISTINCT body_loc_cd) AS locations
FROM (
    SELECT *, day - (dense_rank() OVER (PARTITION BY ofndr_num ORDER BY day))::INT AS run
    FROM {stay_days}
)
GROUP BY ofndr_num, run
