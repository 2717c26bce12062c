SELECT DISTINCT l.body_loc_cd, l.body_loc_desc, facility,
       (SELECT count(*) FROM ofndr_loc_hist h WHERE h.body_loc_cd = l.body_loc_cd) AS history_rows
FROM body_loc_cd l
JOIN {location_labels} n ON n.body_loc_desc IS NOT DISTINCT FROM l.body_loc_desc
WHERE l.body_loc_cd IS NOT NULL
