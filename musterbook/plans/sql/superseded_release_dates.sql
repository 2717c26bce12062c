SELECT *, release - rlse_dt AS days_earlier, coalesce(rlse_dt < release, false) AS superseded
FROM (
    SELECT ofndr_num, rlse_dt, max(rlse_dt) OVER (PARTITION BY ofndr_num) AS release
    FROM prsn_rlse
    WHERE ofndr_num IS NOT NULL AND rlse_tm IS NULL
)
