-- uses: typed_links
SELECT link_id, road_type, start.x AS x1, start.y AS y1, finish.x AS x2, finish.y AS y2
FROM (
    SELECT link_id, road_type, unnest(vertices[:-2]) AS start, unnest(vertices[2:]) AS finish
    FROM typed_links
    WHERE len([point FOR point IN vertices IF point.x IS NULL OR point.y IS NULL]) = 0
)
