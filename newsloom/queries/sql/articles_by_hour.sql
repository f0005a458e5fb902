-- uses: gold_metrics
SELECT publish_hour, count(*) AS articles FROM gold_metrics WHERE published IS NOT NULL GROUP BY ALL
