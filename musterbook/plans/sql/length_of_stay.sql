SELECT body_loc_cd, year(end_dt) AS end_year, count(*) AS stays, avg(days) AS mean_days,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days,
       max(days) AS max_days
FROM {completed_stays}
GROUP BY ALL
