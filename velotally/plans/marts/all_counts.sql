SELECT 'strategic' AS programme, * FROM strategic_counts
UNION ALL
SELECT 'cycleways', * FROM cycleway_counts
