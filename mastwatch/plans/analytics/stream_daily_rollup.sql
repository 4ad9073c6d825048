-- uses: rollup_daily_sites
SELECT * FROM rollup_daily_sites
