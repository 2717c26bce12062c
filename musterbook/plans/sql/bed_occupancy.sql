SELECT trim(p_house_sctn_name, ' ') AS section,
       count(DISTINCT b.bed_id) AS beds,
       count(DISTINCT a.bed_id) AS occupied_beds,
       count(DISTINCT ofndr_num) AS people,
       occupied_beds / beds AS occupancy
FROM dio_bed b
LEFT JOIN dio_ofndr_bed a
       ON a.bed_id = b.bed_id AND ofndr_num IS NOT NULL
      AND strt_dt <= {as_of} AND {as_of} < coalesce(end_dt, {today})
WHERE b.bed_id IS NOT NULL
GROUP BY section
