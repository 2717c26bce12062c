WITH expired AS (
    SELECT ofndr_num, true AS gone FROM ofndr_loc_hist
    GROUP BY ofndr_num
    HAVING count(*) = count(*) FILTER (
        assgn_dt < {today} - INTERVAL 5 YEAR AND end_dt < {today} - INTERVAL 5 YEAR
    )
),
counts(source_table, rows_before, rows_removed) AS (
    SELECT 'ofndr', count(*), count(gone)
    FROM ofndr LEFT JOIN expired USING (ofndr_num)
    UNION ALL
    SELECT 'ofndr_name', count(*), count(gone)
    FROM ofndr_name LEFT JOIN expired USING (ofndr_num)
    UNION ALL
    SELECT 'ofndr_loc_hist', count(*), count(gone)
    FROM ofndr_loc_hist LEFT JOIN expired USING (ofndr_num)
    UNION ALL
    SELECT 'ofndr_lgl_stat', count(*), count(gone)
    FROM ofndr_lgl_stat LEFT JOIN expired USING (ofndr_num)
    UNION ALL
    SELECT 'prsn_rlse', count(*), count(gone)
    FROM prsn_rlse LEFT JOIN expired USING (ofndr_num)
    UNION ALL
    SELECT 'ad_seg', count(*), count(gone)
    FROM ad_seg LEFT JOIN expired USING (ofndr_num)
    UNION ALL
    SELECT 'dio_ofndr_bed', count(*), count(gone)
    FROM dio_ofndr_bed LEFT JOIN expired USING (ofndr_num)
    UNION ALL
    SELECT 'parole_eligibility_tracking', count(*), count(gone)
    FROM parole_eligibility_tracking LEFT JOIN expired USING (ofndr_num)
    UNION ALL
    SELECT 'ofndr_clfn', count(*), count(gone)
    FROM ofndr_clfn LEFT JOIN expired USING (ofndr_num)
    UNION ALL
    SELECT 'dcpln_case', count(*), count(gone)
    FROM dcpln_case LEFT JOIN expired USING (ofndr_num)
    UNION ALL
    SELECT 'wrk_prog_assign', count(*), count(gone)
    FROM wrk_prog_assign LEFT JOIN expired USING (ofndr_num)
    UNION ALL
    SELECT 'ofndr_dob', count(*), count(gone)
    FROM ofndr_dob LEFT JOIN (
        SELECT name_id, true AS gone
        FROM ofndr_name LEFT JOIN expired e USING (ofndr_num)
        GROUP BY name_id HAVING count(e.gone) = count(*)
    ) USING (name_id)
    UNION ALL
    SELECT 'ad_seg_typ', count(*), count(gone)
    FROM ad_seg_typ LEFT JOIN (
        SELECT ad_seg_id, true AS gone
        FROM ad_seg LEFT JOIN expired e USING (ofndr_num)
        GROUP BY ad_seg_id HAVING count(e.gone) = count(*)
    ) USING (ad_seg_id)
    UNION ALL
    SELECT 'parole_eligibility_dates', count(*), count(gone)
    FROM parole_eligibility_dates LEFT JOIN (
        SELECT parole_elig_tracking_id, true AS gone
        FROM parole_eligibility_tracking LEFT JOIN expired e USING (ofndr_num)
        GROUP BY parole_elig_tracking_id HAVING count(e.gone) = count(*)
    ) USING (parole_elig_tracking_id)
)
SELECT *, rows_before - rows_removed AS rows_after FROM counts
