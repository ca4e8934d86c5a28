-- uses: all_counts, winning_deliveries, delivered_counts
-- Both lakes once the winning deliveries have replaced their files.
SELECT * EXCLUDE loaded_at FROM all_counts ANTI JOIN winning_deliveries USING (programme, source_file)
UNION ALL BY NAME
SELECT * FROM delivered_counts
