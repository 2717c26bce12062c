SELECT DISTINCT ofndr_num, trim(ad_seg_typ_desc, ' ') AS ad_seg
FROM ad_seg episode
JOIN ad_seg_typ setting USING (ad_seg_id)
JOIN ad_seg_typ_cd description USING (ad_seg_typ_cd)
WHERE ofndr_num IS NOT NULL AND episode.begin_dt <= {as_of} AND {as_of} < coalesce(end_dt, {today})
QUALIFY setting.begin_dt IS NOT DISTINCT FROM max(setting.begin_dt) OVER (PARTITION BY ofndr_num)
