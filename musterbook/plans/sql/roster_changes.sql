WITH earlier AS {current_facilities: DATE '2022-02-28'},
later AS {current_facilities}
SELECT ofndr_num, earlier.facility AS old_facility, later.facility AS new_facility,
       CASE
           WHEN earlier.ofndr_num IS NULL THEN 'arrived'
           WHEN later.ofndr_num IS NULL THEN 'left'
           WHEN earlier.facility IS DISTINCT FROM later.facility THEN 'moved'
           ELSE 'stayed'
       END AS change
FROM earlier
FULL JOIN later USING (ofndr_num)
