-- uses: latest_cell_metrics
SELECT * FROM latest_cell_metrics
