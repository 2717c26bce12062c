WITH source_columns(source_table, column_name) AS (
    SELECT 'ofndr', column_name FROM (DESCRIBE SELECT * FROM ofndr)
    UNION ALL SELECT 'ofndr_name', column_name FROM (DESCRIBE SELECT * FROM ofndr_name)
    UNION ALL SELECT 'ofndr_dob', column_name FROM (DESCRIBE SELECT * FROM ofndr_dob)
    UNION ALL SELECT 'ofndr_loc_hist', column_name FROM (DESCRIBE SELECT * FROM ofndr_loc_hist)
    UNION ALL SELECT 'ofndr_lgl_stat', column_name FROM (DESCRIBE SELECT * FROM ofndr_lgl_stat)
    UNION ALL SELECT 'prsn_rlse', column_name FROM (DESCRIBE SELECT * FROM prsn_rlse)
    UNION ALL SELECT 'ad_seg', column_name FROM (DESCRIBE SELECT * FROM ad_seg)
    UNION ALL SELECT 'ad_seg_typ', column_name FROM (DESCRIBE SELECT * FROM ad_seg_typ)
    UNION ALL SELECT 'dio_ofndr_bed', column_name FROM (DESCRIBE SELECT * FROM dio_ofndr_bed)
    UNION ALL SELECT 'dio_bed', column_name FROM (DESCRIBE SELECT * FROM dio_bed)
    UNION ALL SELECT 'parole_eligibility_tracking', column_name
        FROM (DESCRIBE SELECT * FROM parole_eligibility_tracking)
    UNION ALL SELECT 'parole_eligibility_dates', column_name
        FROM (DESCRIBE SELECT * FROM parole_eligibility_dates)
    UNION ALL SELECT 'ofndr_clfn', column_name FROM (DESCRIBE SELECT * FROM ofndr_clfn)
    UNION ALL SELECT 'dcpln_case', column_name FROM (DESCRIBE SELECT * FROM dcpln_case)
    UNION ALL SELECT 'wrk_prog_assign', column_name FROM (DESCRIBE SELECT * FROM wrk_prog_assign)
    UNION ALL SELECT 'body_loc_cd', column_name FROM (DESCRIBE SELECT * FROM body_loc_cd)
    UNION ALL SELECT 'ad_seg_typ_cd', column_name FROM (DESCRIBE SELECT * FROM ad_seg_typ_cd)
    UNION ALL SELECT 'clfn_cstdy_lvl_cd', column_name
        FROM (DESCRIBE SELECT * FROM clfn_cstdy_lvl_cd)
    UNION ALL SELECT 'wrk_assign_slot', column_name FROM (DESCRIBE SELECT * FROM wrk_assign_slot)
    UNION ALL SELECT 'pos_loc_cd', column_name FROM (DESCRIBE SELECT * FROM pos_loc_cd)
    UNION ALL SELECT 'job_title', column_name FROM (DESCRIBE SELECT * FROM job_title)
)
SELECT source_table, column_name, count(present) AS row_count,
       count(present) FILTER (value IS NULL) AS null_count, count(DISTINCT value) AS distinct_count
FROM source_columns
LEFT JOIN {source_values} USING (source_table, column_name)
GROUP BY ALL
