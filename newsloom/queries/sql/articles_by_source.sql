-- uses: silver_rebuild
SELECT source, count(*) AS articles FROM silver_rebuild GROUP BY ALL
