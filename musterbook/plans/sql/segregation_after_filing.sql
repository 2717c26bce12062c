SELECT ad_seg_id, p.ofndr_num, begin_dt, count(filing_dt) AS filings,
       max(filing_dt) AS last_filing_dt, begin_dt - max(filing_dt) AS days_since
FROM (
    SELECT DISTINCT ad_seg_id, ofndr_num, begin_dt
    FROM ad_seg
    WHERE ad_seg_id IS NOT NULL AND ofndr_num IS NOT NULL AND begin_dt IS NOT NULL
) p
LEFT JOIN dcpln_case f ON f.ofndr_num = p.ofndr_num AND filing_dt BETWEEN begin_dt - 7 AND begin_dt
GROUP BY ad_seg_id, p.ofndr_num, begin_dt
