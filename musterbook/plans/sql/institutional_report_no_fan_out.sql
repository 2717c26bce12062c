WITH combinations AS {report_combinations},
counts AS (
    SELECT ofndr_num, count(*) AS total,
           count(*) FILTER (filing_dt >= date_trunc('month', {as_of})) AS monthly
    FROM (SELECT ofndr_num, min(assgn_dt) AS arrived FROM combinations GROUP BY ofndr_num)
    JOIN dcpln_case USING (ofndr_num)
    WHERE filing_dt BETWEEN arrived AND {as_of}
    GROUP BY ofndr_num
)
SELECT c.*, coalesce(total, 0) AS writeups, coalesce(monthly, 0) AS writeups_month, employed
FROM combinations c
JOIN {employment_flags} USING (ofndr_num)
LEFT JOIN counts USING (ofndr_num)
