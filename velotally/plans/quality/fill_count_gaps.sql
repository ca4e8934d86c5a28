-- uses: slot_counts
WITH gaps AS (
    SELECT *, lead(slot) OVER series - slot - 1 AS gap_slots, lead(volume) OVER series - volume AS rise
    FROM (SELECT site_id, wave, survey_round, direction, slot, sum(count_value) AS volume FROM slot_counts GROUP BY ALL)
    WINDOW series AS (PARTITION BY site_id, wave, survey_round, direction ORDER BY slot)
    QUALIFY gap_slots <= 8
)
SELECT
    site_id, wave, survey_round, direction,
    (TIME '06:00:00' + to_minutes(15 * (slot + step)))::VARCHAR AS start_time,
    gap_slots,
    volume + rise * step / (gap_slots + 1) AS estimated_count
FROM (SELECT *, unnest(generate_series(1, gap_slots)) AS step FROM gaps)
