WITH locations AS (
    SELECT DISTINCT ON (ofndr_num, day) ofndr_num, day, body_loc_cd
    FROM {stay_days}
    ORDER BY assgn_dt DESC, body_loc_cd
),
statuses AS (
    SELECT DISTINCT ON (ofndr_num, day) ofndr_num, day, lgl_stat_cd
    FROM {status_days}
    ORDER BY stat_beg_dt DESC, lgl_stat_cd NULLS FIRST
),
levels AS (
    SELECT DISTINCT ON (ofndr_num, day) ofndr_num, day, base_cstdy_lvl_cd
    FROM (
        SELECT *, unnest(range(effective_date, least(end_dt, {today}), INTERVAL 1 DAY))::DATE AS day
        FROM ofndr_clfn
    )
    ORDER BY effective_date DESC, base_cstdy_lvl_cd NULLS FIRST
)
SELECT ofndr_num, min(day) AS valid_from, max(day) + 1 AS valid_to,
       body_loc_cd, lgl_stat_cd, base_cstdy_lvl_cd
FROM (
    SELECT *, day - (row_number() OVER same_state)::INT AS run
    FROM locations
    LEFT JOIN statuses USING (ofndr_num, day)
    LEFT JOIN levels USING (ofndr_num, day)
    WINDOW same_state AS (
        PARTITION BY ofndr_num, body_loc_cd, lgl_stat_cd, base_cstdy_lvl_cd ORDER BY day
    )
)
GROUP BY ofndr_num, body_loc_cd, lgl_stat_cd, base_cstdy_lvl_cd, run
