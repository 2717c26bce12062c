SELECT * FROM {report_backfill}
