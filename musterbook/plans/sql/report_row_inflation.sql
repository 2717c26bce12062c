SELECT ofndr_num,
       count(DISTINCT (body_loc_desc, assgn_dt)) AS stays,
       count(DISTINCT (race_cd, sex)) AS person_records,
       (
           SELECT count(DISTINCT [s.lgl_stat_cd])
           FROM ofndr_lgl_stat s
           WHERE s.ofndr_num = r.ofndr_num
             AND stat_beg_dt <= {as_of} AND {as_of} < coalesce(stat_end_dt, {today})
       ) AS legal_statuses,
       (SELECT count(*) FROM {segregation_status} WHERE ofndr_num = r.ofndr_num)
           AS segregation_types,
       (SELECT count(*) FROM {bed_assignments} WHERE ofndr_num = r.ofndr_num) AS beds,
       (SELECT count(*) FROM {custody_levels} WHERE ofndr_num = r.ofndr_num) AS custody_levels,
       combinations
FROM {roster} r
JOIN (
    SELECT ofndr_num, count(*) AS combinations FROM {report_combinations} GROUP BY ofndr_num
) USING (ofndr_num)
WHERE combinations > 1
GROUP BY r.ofndr_num, combinations
