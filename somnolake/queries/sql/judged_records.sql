-- uses: raw_records, instants
SELECT
    r.*,
    s.instant AS start_at,
    e.instant AS end_at,
    x.instant AS exported_at,
    patient_id IS NOT NULL AS _dq_non_null_patient_id,
    device_id IS NOT NULL AS _dq_non_null_device_id,
    coalesce(end_at > start_at, false) AS _dq_session_end_after_start,
    ahi IS NULL OR isnan(ahi) OR ahi >= 0 AS _dq_ahi_non_negative,
    avg_spo2_pct IS NULL OR avg_spo2_pct BETWEEN 50 AND 100 AS _dq_spo2_in_range,
    duration_minutes IS NULL OR duration_minutes BETWEEN 1 AND 1440 AS _dq_duration_plausible,
    _dq_non_null_patient_id AND _dq_non_null_device_id AND _dq_session_end_after_start
        AND _dq_ahi_non_negative AND _dq_duration_plausible AS _dq_passed
FROM raw_records r
LEFT JOIN instants s ON s.text = r.session_start_utc
LEFT JOIN instants e ON e.text = r.session_end_utc
LEFT JOIN instants x ON x.text = r.source_export_ts_utc
