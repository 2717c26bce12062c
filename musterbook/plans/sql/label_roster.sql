SELECT ofndr_num,
       facility AS body_loc_desc,
       race_cd,
       CASE r.sex WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'Transgender' END AS sex,
       CASE r.lgl_stat_cd
           WHEN 'C' THEN 'Sentenced' WHEN '1' THEN 'Non-Criminal' WHEN 'X' THEN 'Federal Inmate'
           ELSE 'Unsentenced'
       END AS lgl_stat_cd,
       dob,
       assgn_dt,
       year(age({as_of}::TIMESTAMP, dob::TIMESTAMP)) AS age,
       CASE
           WHEN dob IS NULL THEN 'error'
           WHEN age < 20 THEN '16-19'
           WHEN age >= 80 THEN '80+'
           ELSE concat(age // 5 * 5, '-', age // 5 * 5 + 4)
       END AS age_group,
       CASE
           WHEN race_cd IN ('K', 'L', 'I', 'N', 'C', 'D', 'E', 'F', 'G', 'J', 'O', 'Q')
               THEN 'Alaska Native'
           WHEN race_cd IN ('A', 'P', 'R') THEN 'Asian Pacific Islander'
           WHEN race_cd = 'B' THEN 'Black'
           WHEN race_cd = 'H' THEN 'Hispanic'
           WHEN race_cd = 'W' THEN 'White'
           ELSE 'Unknown'
       END AS race_type,
       strftime({as_of}, '%B %Y') AS date
FROM {roster} r
JOIN {location_labels} n ON n.body_loc_desc IS NOT DISTINCT FROM r.body_loc_desc
