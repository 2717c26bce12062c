WITH reviews AS (
    SELECT ofndr_num, effective_date, min(trim(clfn_cstdy_title, ' ')) AS level
    FROM ofndr_clfn
    JOIN clfn_cstdy_lvl_cd title ON title.clfn_cstdy_lvl_cd = base_cstdy_lvl_cd
    WHERE ofndr_num IS NOT NULL AND effective_date IS NOT NULL AND clfn_cstdy_title IS NOT NULL
    GROUP BY ALL
)
SELECT a.level AS from_level, b.level AS to_level, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY a.level) AS share,
       avg(b.effective_date - a.effective_date) AS mean_days
FROM reviews a
ASOF JOIN reviews b ON a.ofndr_num = b.ofndr_num AND a.effective_date < b.effective_date
GROUP BY a.level, b.level
