WITH neighbours AS (
    SELECT ofndr_num, body_loc_cd AS from_loc_cd, end_dt,
           lead(body_loc_cd) OVER in_order AS to_loc_cd, lead(assgn_dt) OVER in_order AS next_start
    FROM (
        SELECT DISTINCT ofndr_num, body_loc_cd, assgn_dt, end_dt
        FROM ofndr_loc_hist
        WHERE ofndr_num IS NOT NULL AND body_loc_cd IS NOT NULL AND assgn_dt IS NOT NULL
    )
    WINDOW in_order AS (PARTITION BY ofndr_num ORDER BY assgn_dt, end_dt NULLS LAST, body_loc_cd)
)
SELECT from_loc_cd, to_loc_cd, count(*) AS transfers, count(DISTINCT ofndr_num) AS people,
       count(*) / sum(count(*)) OVER (PARTITION BY from_loc_cd) AS share
FROM neighbours
WHERE end_dt = next_start AND from_loc_cd <> to_loc_cd
GROUP BY from_loc_cd, to_loc_cd
