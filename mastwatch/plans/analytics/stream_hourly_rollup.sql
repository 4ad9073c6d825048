-- uses: rollup_hourly_cells
SELECT * FROM rollup_hourly_cells
