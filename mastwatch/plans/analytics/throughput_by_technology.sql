SELECT technology, round(avg(throughput_mbps)::DECIMAL(28, 10), 1)::DOUBLE AS avg_throughput_mbps
FROM cell_metrics
GROUP BY technology
