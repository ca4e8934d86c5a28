-- uses: site_dimension
WITH RECURSIVE placed AS (
    SELECT site_id, easting AS x, northing AS y FROM site_dimension WHERE abs(easting) + abs(northing) > 0
), neighbours AS MATERIALIZED (
    SELECT one.site_id AS member, other.site_id AS neighbour
    FROM placed AS one
    JOIN placed AS other ON other.x BETWEEN one.x - 31 AND one.x + 31
    WHERE round(sqrt((one.x - other.x) ** 2 + (one.y - other.y) ** 2), 3) <= 30
), reachable AS (
    SELECT site_id, site_id AS member FROM placed
    UNION
    SELECT site_id, neighbour FROM reachable JOIN neighbours USING (member)
)
SELECT site_id, min(member) AS group_id, count(*) AS group_size FROM reachable GROUP BY site_id
