SELECT DISTINCT ofndr_num, if(job.wrk_slot_id IS NULL, 'No', 'Yes') AS employed
FROM {roster}
LEFT JOIN {current_jobs} job USING (ofndr_num)
