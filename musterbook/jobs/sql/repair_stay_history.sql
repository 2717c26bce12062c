SELECT ofndr_num, assgn_dt, body_loc_cd,
       least(kept.end_dt, lead(assgn_dt) OVER (PARTITION BY ofndr_num ORDER BY assgn_dt)) AS end_dt,
       kept.end_dt AS recorded_end_dt
FROM (
    SELECT DISTINCT ON (ofndr_num, assgn_dt) *
    FROM ofndr_loc_hist
    WHERE ofndr_num IS NOT NULL AND body_loc_cd IS NOT NULL AND assgn_dt IS NOT NULL
      AND (end_dt IS NULL OR end_dt > assgn_dt)
    ORDER BY end_dt DESC NULLS FIRST, body_loc_cd
) kept
