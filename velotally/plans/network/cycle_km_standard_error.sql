-- uses: interval_flows, network_lengths
WITH strata AS (
    SELECT wave, count(*) AS n, avg(flow * length / 1000) AS estimate, var_samp(flow * length / 1000) AS variance
    FROM interval_flows
    JOIN network_lengths USING (functional_area, road_type)
    GROUP BY wave, functional_area, road_type
)
SELECT
    wave,
    sum(estimate) AS cycle_km,
    sqrt(sum(variance / n)) AS standard_error,
    count(*) AS n_strata,
    sum(n)::BIGINT AS n_sites,
    count(*) FILTER (n = 1) AS n_lone_strata
FROM strata
GROUP BY wave
