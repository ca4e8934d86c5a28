-- uses: network_lengths
SELECT
    functional_area,
    count(*) AS n_road_types,
    sum(length) / 1000 AS network_km,
    network_km / nullif(sum(network_km) OVER (), 0) AS share
FROM network_lengths
GROUP BY functional_area
