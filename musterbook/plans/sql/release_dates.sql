SELECT DISTINCT ofndr_num, release
FROM {superseded_release_dates}
