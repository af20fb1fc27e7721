"""Layer jobs and reports: functions of (spark, root) over a data set folder."""
