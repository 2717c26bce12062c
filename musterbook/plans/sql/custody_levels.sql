SELECT DISTINCT ofndr_num, trim(clfn_cstdy_title, ' ') AS custody_level
FROM ofndr_clfn
JOIN clfn_cstdy_lvl_cd title ON title.clfn_cstdy_lvl_cd = base_cstdy_lvl_cd
WHERE ofndr_num IS NOT NULL AND effective_date <= {as_of} AND {as_of} < coalesce(end_dt, {today})
