-- Every point of every line of a route; a coordinate that is not a number is null.
WITH geometries AS (
    SELECT route_id, if(json_valid(feature_json), feature_json, NULL)::JSON -> 'geometry' AS shape FROM cycle_routes
), line_lists AS (
    SELECT
        route_id,
        CASE shape ->> 'type'
            WHEN 'LineString' THEN [shape -> 'coordinates']
            WHEN 'MultiLineString' THEN json_extract(shape, '$.coordinates[*]')
        END AS lines
    FROM geometries
), lines AS (
    SELECT route_id, generate_subscripts(lines, 1) AS line_no, json_extract(unnest(lines), '$[*]') AS points
    FROM line_lists
)
SELECT
    route_id,
    line_no,
    point_no,
    if(json_type(point -> 0) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), point ->> 0, NULL)::DOUBLE AS x,
    if(json_type(point -> 1) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), point ->> 1, NULL)::DOUBLE AS y
FROM (SELECT route_id, line_no, generate_subscripts(points, 1) AS point_no, unnest(points) AS point FROM lines)
