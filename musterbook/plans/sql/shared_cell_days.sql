WITH cell_days AS (
    SELECT DISTINCT ofndr_num, day,
           trim(p_house_sctn_name, ' ') AS section, trim(cell_id, ' ') AS cell
    FROM {bed_days}
    JOIN dio_bed USING (bed_id)
    WHERE section <> '' AND cell <> ''
)
SELECT DISTINCT a.ofndr_num AS person_a, b.ofndr_num AS person_b, day
FROM cell_days a
JOIN cell_days b USING (section, cell, day)
WHERE a.ofndr_num <> b.ofndr_num
