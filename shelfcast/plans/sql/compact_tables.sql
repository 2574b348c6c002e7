-- The rows per site of both collections, which is all that a new output folder holds.
SELECT 'daily_features' AS table_name, site_id, count(*) AS n_rows FROM daily_features GROUP BY ALL
UNION ALL
SELECT 'weekly_features', site_id, count(*) FROM weekly_features GROUP BY ALL
