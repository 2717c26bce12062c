SELECT ofndr_num, age, lgl_stat_cd, race_type, sex, dob, assgn_dt, body_loc_desc, release,
       coalesce(ad_seg, '') AS ad_seg, bed_assign, parole_date, furlough_date, custody_level
FROM {label_roster}
LEFT JOIN {release_dates} USING (ofndr_num)
LEFT JOIN {segregation_status} USING (ofndr_num)
LEFT JOIN {bed_assignments} USING (ofndr_num)
LEFT JOIN {parole_dates} USING (ofndr_num)
LEFT JOIN {furlough_dates} USING (ofndr_num)
LEFT JOIN {custody_levels} USING (ofndr_num)
