WITH settings AS (
    SELECT ad_seg_id, begin_dt, trim(ad_seg_typ_desc, ' ') AS seg_type
    FROM ad_seg_typ
    JOIN ad_seg_typ_cd description USING (ad_seg_typ_cd)
    WHERE ad_seg_typ_desc IS NOT NULL
),
typed AS (
    SELECT DISTINCT ofndr_num, day, seg_type
    FROM {segregation_days} d
    LEFT JOIN settings s ON s.ad_seg_id = d.ad_seg_id AND begin_dt <= day
    QUALIFY rank() OVER (PARTITION BY d.ad_seg_id, day ORDER BY begin_dt DESC) = 1
)
SELECT year(day) AS year, seg_type, count(*) AS person_days, count(DISTINCT ofndr_num) AS people
FROM typed
GROUP BY ALL
