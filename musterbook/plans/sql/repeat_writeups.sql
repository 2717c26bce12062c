SELECT ofndr_num, d.filing_dt, count(*) FILTER (f.filing_dt = d.filing_dt) AS filings_that_day,
       count(*) AS filings_30d
FROM (SELECT DISTINCT ofndr_num, filing_dt FROM dcpln_case) d
JOIN dcpln_case f USING (ofndr_num)
WHERE f.filing_dt BETWEEN d.filing_dt - 29 AND d.filing_dt
GROUP BY ofndr_num, d.filing_dt
HAVING count(*) >= 3
