SELECT
    row_number() OVER (ORDER BY count(*) DESC, cell_id, incident_type)::INTEGER AS place,
    cell_id, incident_type, count(*) AS incident_count
FROM incidents
GROUP BY cell_id, incident_type
QUALIFY place <= 15
