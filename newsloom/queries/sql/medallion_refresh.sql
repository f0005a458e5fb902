-- uses: gold_metrics
SELECT * FROM gold_metrics
