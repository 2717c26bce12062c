SELECT body_loc_cd,
       date_trunc('month', day)::DATE AS month,
       CASE lgl_stat_cd
           WHEN 'C' THEN 'Sentenced' WHEN '1' THEN 'Non-Criminal' WHEN 'X' THEN 'Federal Inmate'
           ELSE 'Unsentenced'
       END AS legal_status,
       count(DISTINCT (ofndr_num, day)) AS bed_days,
       count(DISTINCT ofndr_num) AS people
FROM {stay_days}
LEFT JOIN {status_days} USING (ofndr_num, day)
GROUP BY ALL
