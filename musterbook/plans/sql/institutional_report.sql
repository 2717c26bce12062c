WITH combinations AS {report_combinations},
counts AS (
    SELECT ofndr_num, count(*) AS total, count(*) FILTER (this_month) AS monthly
    FROM (
        SELECT ofndr_num, filing_dt >= date_trunc('month', {as_of}) AS this_month
        FROM combinations
        JOIN dcpln_case USING (ofndr_num)
        WHERE filing_dt BETWEEN assgn_dt AND {as_of}
    )
    GROUP BY ofndr_num
)
SELECT c.*, coalesce(total, 0) AS writeups, coalesce(monthly, 0) AS writeups_month, employed
FROM combinations c
JOIN combinations copies USING (ofndr_num)
JOIN {employment_flags} USING (ofndr_num)
LEFT JOIN counts USING (ofndr_num)
