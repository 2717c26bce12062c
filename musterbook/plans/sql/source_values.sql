-- Every value of every source table, as text.
WITH whole_rows AS (
    SELECT 'ofndr' AS source_table, to_json(t) AS whole_row FROM ofndr t
    UNION ALL SELECT 'ofndr_name', to_json(t) FROM ofndr_name t
    UNION ALL SELECT 'ofndr_dob', to_json(t) FROM ofndr_dob t
    UNION ALL SELECT 'ofndr_loc_hist', to_json(t) FROM ofndr_loc_hist t
    UNION ALL SELECT 'ofndr_lgl_stat', to_json(t) FROM ofndr_lgl_stat t
    UNION ALL SELECT 'prsn_rlse', to_json(t) FROM prsn_rlse t
    UNION ALL SELECT 'ad_seg', to_json(t) FROM ad_seg t
    UNION ALL SELECT 'ad_seg_typ', to_json(t) FROM ad_seg_typ t
    UNION ALL SELECT 'dio_ofndr_bed', to_json(t) FROM dio_ofndr_bed t
    UNION ALL SELECT 'dio_bed', to_json(t) FROM dio_bed t
    UNION ALL SELECT 'parole_eligibility_tracking', to_json(t) FROM parole_eligibility_tracking t
    UNION ALL SELECT 'parole_eligibility_dates', to_json(t) FROM parole_eligibility_dates t
    UNION ALL SELECT 'ofndr_clfn', to_json(t) FROM ofndr_clfn t
    UNION ALL SELECT 'dcpln_case', to_json(t) FROM dcpln_case t
    UNION ALL SELECT 'wrk_prog_assign', to_json(t) FROM wrk_prog_assign t
    UNION ALL SELECT 'body_loc_cd', to_json(t) FROM body_loc_cd t
    UNION ALL SELECT 'ad_seg_typ_cd', to_json(t) FROM ad_seg_typ_cd t
    UNION ALL SELECT 'clfn_cstdy_lvl_cd', to_json(t) FROM clfn_cstdy_lvl_cd t
    UNION ALL SELECT 'wrk_assign_slot', to_json(t) FROM wrk_assign_slot t
    UNION ALL SELECT 'pos_loc_cd', to_json(t) FROM pos_loc_cd t
    UNION ALL SELECT 'job_title', to_json(t) FROM job_title t
)
SELECT source_table, column_name, whole_row ->> column_name AS value, true AS present
FROM (SELECT *, unnest(json_keys(whole_row)) AS column_name FROM whole_rows)
