SELECT r.ofndr_num, max(effective_date) AS classified_on, {as_of} - classified_on AS days_old,
       if(classified_on IS NULL, 'missing', 'outdated') AS reason
FROM {roster} r
LEFT JOIN ofndr_clfn c
       ON c.ofndr_num = r.ofndr_num
      AND effective_date <= {as_of} AND {as_of} < coalesce(end_dt, {today})
GROUP BY r.ofndr_num
HAVING classified_on IS NULL OR days_old > 365
