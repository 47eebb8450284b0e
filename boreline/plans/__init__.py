"""Jobs: functions of (spark, source_dir, ...) that read the sources, run an analysis and
return a DataFrame, with reference SQL beside them for cross-checking."""
