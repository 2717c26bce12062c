SELECT f.ofndr_num, f.filing_dt, body_loc_cd, assgn_dt, base_cstdy_lvl_cd
FROM dcpln_case f
LEFT JOIN LATERAL (
    SELECT body_loc_cd, assgn_dt
    FROM ofndr_loc_hist h
    WHERE h.ofndr_num = f.ofndr_num
      AND assgn_dt <= f.filing_dt AND f.filing_dt < coalesce(end_dt, {today})
    ORDER BY assgn_dt DESC, body_loc_cd NULLS FIRST
    LIMIT 1
) ON true
LEFT JOIN LATERAL (
    SELECT base_cstdy_lvl_cd
    FROM ofndr_clfn c
    WHERE c.ofndr_num = f.ofndr_num
      AND effective_date <= f.filing_dt AND f.filing_dt < coalesce(end_dt, {today})
    ORDER BY effective_date DESC, base_cstdy_lvl_cd NULLS FIRST
    LIMIT 1
) ON true
