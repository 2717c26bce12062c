WITH counts AS (
    SELECT body_loc_cd, day, count(DISTINCT ofndr_num) AS people
    FROM (
        SELECT l.body_loc_cd, unnest(range(DATE '2012-01-01', {today}, INTERVAL 1 DAY))::DATE AS day
        FROM body_loc_cd l
        WHERE loc_typ_cd = 'C' AND l.body_loc_cd IS NOT NULL
    )
    LEFT JOIN {stay_days} USING (body_loc_cd, day)
    GROUP BY ALL
)
SELECT *, avg(people) OVER recent AS average_30d, max(people) OVER recent AS peak_30d
FROM counts
WINDOW recent AS (PARTITION BY body_loc_cd ORDER BY day ROWS 29 PRECEDING)
