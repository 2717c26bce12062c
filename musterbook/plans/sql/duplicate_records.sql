SELECT source_table, ofndr_num, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
FROM (
    SELECT source_table, ofndr_num, whole_row
    FROM {interval_rows}
    WHERE start_dt <= {as_of} AND {as_of} < coalesce(end_dt, {today})
    UNION ALL
    SELECT 'ofndr', ofndr_num, to_json(t)::VARCHAR FROM ofndr t
)
WHERE ofndr_num IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
