SELECT trim(wrk_loc_desc, ' ') AS workplace,
       trim(job_title_desc, ' ') AS job,
       count(*) AS workers,
       count(*) FILTER (rate IS NULL OR max_hr_wk IS NULL) AS unpriced,
       coalesce(sum(max_hr_wk), 0)::BIGINT AS weekly_hours,
       coalesce(sum(rate * max_hr_wk), 0)::DECIMAL(28, 2) AS weekly_pay
FROM (SELECT *, coalesce(adhoc_pay_rate, pay_rate) AS rate FROM {current_jobs})
GROUP BY ALL
