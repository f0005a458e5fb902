-- uses: flat_enrichments, accepted_updates
SELECT DISTINCT ON (article_id) * EXCLUDE (write_id)
FROM (SELECT * FROM flat_enrichments UNION ALL BY NAME SELECT * FROM accepted_updates)
ORDER BY write_id DESC NULLS LAST
