-- uses: latest_deliveries, parse_count_files
SELECT * FROM latest_deliveries JOIN parse_count_files USING (delivery_id)
