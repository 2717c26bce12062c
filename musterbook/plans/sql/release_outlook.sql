SELECT body_loc_desc AS facility,
       CASE
           WHEN release IS NULL THEN 'no_date'
           WHEN release < {as_of} THEN 'overdue'
           WHEN release <= {as_of} + 30 THEN '0-30'
           WHEN release <= {as_of} + 90 THEN '31-90'
           WHEN release <= {as_of} + 365 THEN '91-365'
           ELSE 'later'
       END AS horizon,
       count(DISTINCT ofndr_num) AS people,
       count(DISTINCT ofndr_num) FILTER (parole_date <= {as_of}) AS parole_eligible
FROM {label_roster}
LEFT JOIN {release_dates} USING (ofndr_num)
LEFT JOIN {parole_dates} USING (ofndr_num)
GROUP BY ALL
