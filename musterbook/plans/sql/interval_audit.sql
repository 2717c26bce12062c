WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id, least(end_dt, {today}) AS stop FROM {interval_rows}
),
overlapping AS (
    SELECT DISTINCT a.id, true AS overlaps_another
    FROM numbered a
    JOIN numbered b USING (source_table, ofndr_num)
    WHERE a.id <> b.id AND a.start_dt < least(a.stop, b.stop) AND b.start_dt < least(a.stop, b.stop)
)
SELECT source_table,
       count(id) AS row_count,
       count(id) FILTER (ofndr_num IS NULL) AS no_person,
       count(id) FILTER (start_dt IS NULL) AS no_start,
       count(id) FILTER (end_dt IS NULL) AS open_rows,
       count(id) FILTER (end_dt < start_dt) AS reversed_rows,
       count(id) FILTER (end_dt = start_dt) AS zero_length,
       count(id) - count(DISTINCT whole_row) AS surplus_copies,
       count(overlaps_another) AS overlapping_rows
FROM unnest([
    'ofndr_loc_hist', 'ofndr_lgl_stat', 'ad_seg', 'dio_ofndr_bed', 'ofndr_clfn', 'wrk_prog_assign'
]) names(source_table)
LEFT JOIN numbered USING (source_table)
LEFT JOIN overlapping USING (id)
GROUP BY source_table
