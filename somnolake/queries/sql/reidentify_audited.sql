-- uses: vault_refresh
SELECT
    request_id, requested_by,
    timezone('UTC', requested_at_utc) AS requested_at_utc,
    CASE
        WHEN NOT coalesce(requester_group = 'phi_admin' AND trim(reason_text, ' ') != '', false) THEN 'denied'
        WHEN v.patient_key IS NULL THEN 'unknown_key'
        ELSE 'resolved'
    END AS outcome,
    if(outcome = 'resolved', v.patient_id, NULL) AS patient_id
FROM reidentify_requests r
LEFT JOIN vault_refresh v ON v.patient_key = lower(r.patient_key)
