-- uses: route_segments
WITH features AS (
    SELECT route_id, if(json_valid(feature_json), feature_json, NULL)::JSON AS feature FROM cycle_routes
), sizes AS (
    SELECT route_id, count(*) AS n, sum(length) AS metres FROM route_segments GROUP BY route_id
)
SELECT
    route_id,
    if(json_type(feature, '$.properties.name') = 'VARCHAR', feature ->> '$.properties.name', NULL) AS route_name,
    if(json_type(feature, '$.properties.status') = 'VARCHAR', feature ->> '$.properties.status', NULL) AS status,
    CASE WHEN json_type(feature) IS DISTINCT FROM 'OBJECT' THEN 'bad_json' WHEN n > 0 THEN 'ok' ELSE 'no_line' END
        AS outcome,
    coalesce(n, 0) AS n_segments,
    coalesce(metres, 0) AS length_m
FROM features
LEFT JOIN sizes USING (route_id)
