SELECT ofndr_num, max(furlgh_elgb_dt) AS furlough_date
FROM ofndr_clfn
GROUP BY ofndr_num
HAVING ofndr_num IS NOT NULL AND furlough_date > {as_of}
