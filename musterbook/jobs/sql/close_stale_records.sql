WITH spells AS (
    SELECT *, lead(spell_start) OVER (PARTITION BY ofndr_num ORDER BY spell_start) AS next_start
    FROM {custody_spells}
), recorded(source_table, ofndr_num, code, start_dt, recorded_end_dt) AS (
    SELECT 'ad_seg', ofndr_num, ad_seg_id, begin_dt, end_dt FROM ad_seg
    UNION ALL
    SELECT 'dio_ofndr_bed', ofndr_num, bed_id, strt_dt, end_dt FROM dio_ofndr_bed
    UNION ALL
    SELECT 'wrk_prog_assign', ofndr_num, wrk_slot_id, wrk_prog_strt_dt, end_dt FROM wrk_prog_assign
)
SELECT recorded.*, spell_end AS end_dt,
       next_start IS NOT NULL AND coalesce(recorded_end_dt > next_start, true) AS revived
FROM recorded
JOIN spells USING (ofndr_num)
WHERE NOT ongoing AND spell_start <= start_dt AND start_dt < spell_end
  AND coalesce(recorded_end_dt > spell_end, true)
