SELECT article_id, count(*) AS deliveries, (sum(count(*)) OVER ())::BIGINT AS total_deliveries
FROM bronze_news GROUP BY article_id QUALIFY deliveries * 200 >= total_deliveries
