WITH links(child_table, child_column, parent_table, parent_column) AS (
    VALUES
    ('ofndr_name', 'ofndr_num', 'ofndr', 'ofndr_num'),
    ('ofndr_loc_hist', 'ofndr_num', 'ofndr', 'ofndr_num'),
    ('ofndr_lgl_stat', 'ofndr_num', 'ofndr', 'ofndr_num'),
    ('prsn_rlse', 'ofndr_num', 'ofndr', 'ofndr_num'),
    ('ad_seg', 'ofndr_num', 'ofndr', 'ofndr_num'),
    ('dio_ofndr_bed', 'ofndr_num', 'ofndr', 'ofndr_num'),
    ('parole_eligibility_tracking', 'ofndr_num', 'ofndr', 'ofndr_num'),
    ('ofndr_clfn', 'ofndr_num', 'ofndr', 'ofndr_num'),
    ('dcpln_case', 'ofndr_num', 'ofndr', 'ofndr_num'),
    ('wrk_prog_assign', 'ofndr_num', 'ofndr', 'ofndr_num'),
    ('ofndr_dob', 'name_id', 'ofndr_name', 'name_id'),
    ('ofndr_loc_hist', 'body_loc_cd', 'body_loc_cd', 'body_loc_cd'),
    ('ad_seg_typ', 'ad_seg_id', 'ad_seg', 'ad_seg_id'),
    ('ad_seg_typ', 'ad_seg_typ_cd', 'ad_seg_typ_cd', 'ad_seg_typ_cd'),
    ('dio_ofndr_bed', 'bed_id', 'dio_bed', 'bed_id'),
    ('parole_eligibility_dates', 'parole_elig_tracking_id', 'parole_eligibility_tracking',
     'parole_elig_tracking_id'),
    ('ofndr_clfn', 'base_cstdy_lvl_cd', 'clfn_cstdy_lvl_cd', 'clfn_cstdy_lvl_cd'),
    ('wrk_prog_assign', 'wrk_slot_id', 'wrk_assign_slot', 'wrk_slot_id'),
    ('wrk_assign_slot', 'pos_loc_cd', 'pos_loc_cd', 'pos_loc_cd'),
    ('wrk_assign_slot', 'job_title_cd', 'job_title', 'job_title_cd')
),
cells AS {source_values}
SELECT child_table, parent_table,
       count(c.present) AS child_rows,
       count(c.present) FILTER (c.value IS NULL) AS null_rows,
       count(c.value) FILTER (p.value IS NULL) AS orphan_rows,
       count(DISTINCT c.value) FILTER (p.value IS NULL) AS orphan_keys
FROM links
LEFT JOIN cells c ON c.source_table = child_table AND c.column_name = child_column
LEFT JOIN (SELECT DISTINCT * FROM cells) p
       ON p.source_table = parent_table AND p.column_name = parent_column AND p.value = c.value
GROUP BY ALL
