SELECT ofndr_num, min(day) AS gap_start, max(day) + 1 AS gap_end, count(*) AS days
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY ofndr_num ORDER BY day))::INT AS run
    FROM (SELECT ofndr_num, day FROM {stay_days} EXCEPT SELECT ofndr_num, day FROM {bed_days})
)
GROUP BY ofndr_num, run
