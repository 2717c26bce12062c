SELECT 'ofndr_loc_hist' AS source_table, ofndr_num, body_loc_cd::VARCHAR AS code,
       assgn_dt AS start_dt, end_dt, to_json(t)::VARCHAR AS whole_row
FROM ofndr_loc_hist t
UNION ALL
SELECT 'ofndr_lgl_stat', ofndr_num, lgl_stat_cd, stat_beg_dt, stat_end_dt, to_json(t)::VARCHAR
FROM ofndr_lgl_stat t
UNION ALL
SELECT 'ad_seg', ofndr_num, ad_seg_id::VARCHAR, begin_dt, end_dt, to_json(t)::VARCHAR
FROM ad_seg t
UNION ALL
SELECT 'dio_ofndr_bed', ofndr_num, bed_id::VARCHAR, strt_dt, end_dt, to_json(t)::VARCHAR
FROM dio_ofndr_bed t
UNION ALL
SELECT 'ofndr_clfn', ofndr_num, base_cstdy_lvl_cd, effective_date, end_dt, to_json(t)::VARCHAR
FROM ofndr_clfn t
UNION ALL
SELECT 'wrk_prog_assign', ofndr_num, wrk_slot_id::VARCHAR, wrk_prog_strt_dt, end_dt,
       to_json(t)::VARCHAR
FROM wrk_prog_assign t
