-- uses: slot_counts
WITH padded AS (
    SELECT site_id, wave, survey_round, slot, count_value FROM slot_counts
    UNION ALL
    SELECT *, unnest(range(64)), 0 FROM (SELECT DISTINCT site_id, wave, survey_round FROM slot_counts)
), hours AS (
    SELECT
        site_id, wave, survey_round, slot,
        sum(volume) OVER (PARTITION BY site_id, wave, survey_round)::BIGINT AS day_total,
        sum(volume) OVER next_four::BIGINT AS peak_volume,
        max(volume) OVER next_four AS busiest
    FROM (SELECT site_id, wave, survey_round, slot, sum(count_value) AS volume FROM padded GROUP BY ALL)
    WINDOW next_four AS (
        PARTITION BY site_id, wave, survey_round ORDER BY slot ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    )
)
SELECT
    site_id, wave, survey_round, day_total,
    (TIME '06:00:00' + to_minutes(15 * slot))::VARCHAR AS peak_start,
    peak_volume,
    if(busiest > 0, peak_volume / (4 * busiest), NULL) AS peak_hour_factor
FROM hours
WHERE slot <= 60
QUALIFY row_number() OVER (PARTITION BY site_id, wave, survey_round ORDER BY peak_volume DESC, slot) = 1
