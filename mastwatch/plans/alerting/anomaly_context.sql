-- uses: graded_flags
SELECT * EXCLUDE (detected_ts, severity) FROM graded_flags
