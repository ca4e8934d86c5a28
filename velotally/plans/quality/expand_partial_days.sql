-- uses: slot_counts
WITH volumes AS (
    SELECT
        site_id, wave, survey_round, functional_area, slot,
        sum(count_value) AS volume,
        if(count(*) OVER (PARTITION BY site_id, wave, survey_round) = 64, volume, NULL) AS complete_volume
    FROM slot_counts
    GROUP BY site_id, wave, survey_round, functional_area, slot
), weighted AS (
    SELECT
        *,
        sum(complete_volume) OVER (PARTITION BY functional_area, slot) AS weight,
        sum(complete_volume) OVER (PARTITION BY functional_area) AS day_weight
    FROM volumes
)
SELECT
    site_id, wave, survey_round, functional_area,
    count(*) AS n_slots,
    sum(volume)::BIGINT AS observed_total,
    CASE
        WHEN n_slots = 64 THEN observed_total
        WHEN sum(weight) > 0 THEN observed_total * any_value(day_weight) / sum(weight)
    END AS expanded_total
FROM weighted
GROUP BY site_id, wave, survey_round, functional_area
