SELECT grouping(body_loc_desc) = 1 AS is_total,
       body_loc_desc AS facility,
       count(DISTINCT ofndr_num) AS people,
       count(DISTINCT ofndr_num) FILTER (lgl_stat_cd = 'Sentenced') AS sentenced,
       count(DISTINCT ofndr_num) FILTER (lgl_stat_cd = 'Unsentenced') AS unsentenced,
       count(DISTINCT ofndr_num) FILTER (lgl_stat_cd = 'Federal Inmate') AS federal,
       count(DISTINCT ofndr_num) FILTER (lgl_stat_cd = 'Non-Criminal') AS non_criminal
FROM {label_roster}
GROUP BY ROLLUP (body_loc_desc)
