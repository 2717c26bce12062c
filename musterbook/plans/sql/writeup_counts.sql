SELECT ofndr_num,
       count(*) FILTER (filing_dt BETWEEN assgn_dt AND {as_of}) AS writeups,
       count(*) FILTER (
           filing_dt BETWEEN greatest(assgn_dt, date_trunc('month', {as_of})) AND {as_of}
       ) AS writeups_month
FROM {roster}
LEFT JOIN dcpln_case USING (ofndr_num)
GROUP BY ofndr_num
