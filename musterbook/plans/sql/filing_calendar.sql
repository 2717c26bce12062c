SELECT filing_dt,
       count(*) AS filings,
       (sum(count(*)) OVER (PARTITION BY last_day(filing_dt) ORDER BY filing_dt))::BIGINT
           AS month_to_date,
       year(filing_dt) AS year,
       month(filing_dt) AS month,
       day(filing_dt) AS day,
       date_trunc('month', filing_dt)::DATE AS month_start,
       date_trunc('month', filing_dt)::DATE - 1 AS previous_month_end,
       strftime(filing_dt, '%B %Y') AS month_label,
       strftime(filing_dt, '%B %-d, %Y') AS long_label,
       strftime(filing_dt, '%-m/%-d/%Y') AS numeric_label,
       strftime(filing_dt, '%B-%Y') AS folder_label,
       strftime(filing_dt, '%B%-d') AS file_label
FROM dcpln_case
WHERE filing_dt IS NOT NULL
GROUP BY filing_dt
