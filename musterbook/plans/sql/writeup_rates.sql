SELECT body_loc_cd, year(day) AS year, count(DISTINCT (d.ofndr_num, day)) AS bed_days,
       count(filing_dt) AS filings, 1000 * filings / bed_days AS per_1000_days
FROM (SELECT DISTINCT ofndr_num, body_loc_cd, day FROM {stay_days}) d
LEFT JOIN dcpln_case f ON f.ofndr_num = d.ofndr_num AND filing_dt = day
GROUP BY body_loc_cd, year(day)
