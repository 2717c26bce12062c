SELECT ofndr_num, count(*) AS filed, count(*) FILTER (filing_dt >= arrived) AS reported,
       count(*) FILTER (filing_dt < arrived) AS hidden
FROM (SELECT ofndr_num, min(assgn_dt) AS arrived FROM {roster} GROUP BY ofndr_num)
JOIN dcpln_case USING (ofndr_num)
WHERE filing_dt BETWEEN date_trunc('month', {as_of}) AND {as_of}
GROUP BY ofndr_num
HAVING hidden > 0
