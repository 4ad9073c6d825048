-- The severe alerts that no ticket names, with the title that their ticket would have.
SELECT
    *,
    coalesce(possible_cause, 'Network anomaly') || ' on ' || coalesce(cell_id, 'None')
        AS short_description
FROM alerts
ANTI JOIN tickets USING (alert_id)
WHERE severity IN ('HIGH', 'CRITICAL')
