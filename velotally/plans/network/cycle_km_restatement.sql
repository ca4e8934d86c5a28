-- uses: interval_flows, network_lengths
WITH strata AS (
    SELECT
        wave, functional_area, avg(published_flow * length / 1000) AS published, avg(flow * length / 1000) AS restated
    FROM interval_flows
    JOIN network_lengths USING (functional_area, road_type)
    GROUP BY wave, functional_area, road_type
)
SELECT
    wave,
    functional_area,
    sum(published) AS published_cycle_km,
    sum(restated) AS restated_cycle_km,
    restated_cycle_km / nullif(published_cycle_km, 0) AS revision_ratio
FROM strata
GROUP BY wave, functional_area
