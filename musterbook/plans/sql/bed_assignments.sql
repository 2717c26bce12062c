SELECT ofndr_num,
       concat_ws(
           ' ',
           coalesce(trim(p_house_sctn_name, ' '), 'NA'),
           coalesce(trim(cell_id, ' '), 'NA'),
           coalesce(trim(bed_name, ' '), 'NA')
       ) AS bed_assign
FROM dio_ofndr_bed
JOIN dio_bed USING (bed_id)
WHERE ofndr_num IS NOT NULL AND strt_dt <= {as_of} AND {as_of} < coalesce(end_dt, {today})
