-- uses: kept_uploads
WITH RECURSIVE links AS (
    SELECT DISTINCT device_id, patient_key FROM kept_uploads
), labels(device_id, group_id) USING KEY (device_id) AS (
    SELECT DISTINCT device_id, device_id FROM links
    UNION ALL
    SELECT l.device_id, min(p.group_id)
    FROM (SELECT patient_key, min(group_id) AS group_id FROM labels JOIN links USING (device_id) GROUP BY 1) p
    JOIN links l USING (patient_key)
    JOIN recurring.labels known ON known.device_id = l.device_id AND p.group_id < known.group_id
    GROUP BY 1
), sizes AS (
    SELECT group_id, count(DISTINCT device_id) AS group_devices, count(DISTINCT patient_key) AS group_patients
    FROM labels
    JOIN links USING (device_id)
    GROUP BY 1
)
SELECT device_id, group_id, group_devices, group_patients FROM labels JOIN sizes USING (group_id)
