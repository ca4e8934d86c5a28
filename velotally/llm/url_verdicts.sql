WITH site_rules(host, path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), blocked(pattern, regex) AS (
    VALUES ('||ads.', '^([^/?#]*\.)?ads\.'), ('/ads/', '/ads/'), ('/banner/*/click^', '/banner/.*/click(\W|_|$)'),
        ('^casino^', '(\W|_)casino(\W|_|$)'), ('/wp-admin/', '/wp-admin/'), ('/login^', '/login(\W|_|$)'),
        ('/cart^', '/cart(\W|_|$)'), ('.exe|', '\.exe$'), ('.zip|', '\.zip$'), ('^sessionid=', '(\W|_)sessionid='),
        ('^utm_source=', '(\W|_)utm_source='), ('^page=*&ref=', '(\W|_)page=.*&ref=')
), parts AS (
    SELECT page_id, unnest(regexp_extract(coalesce(url, ''), '(?s)://([^/?#]*)([^?#]*)(.*)', ['name', 'path', 'rest']))
    FROM pages
), addresses AS (
    SELECT *, translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host FROM parts
)
SELECT page_id, host, path, site.rule, coalesce(site.verdict, if(hit.pattern IS NULL, 'allow', 'block')) AS verdict,
    if(site.rule IS NULL, hit.pattern, NULL) AS pattern
FROM addresses AS page
LEFT JOIN LATERAL (
    SELECT own.host || own.path AS rule, own.verdict FROM site_rules AS own
    WHERE ends_with('.' || page.host, '.' || own.host) AND starts_with(page.path, own.path)
    ORDER BY length(rule) DESC LIMIT 1
) AS site ON true
LEFT JOIN LATERAL (
    SELECT pattern FROM blocked WHERE regexp_matches(page.host || page.path || page.rest, '(?is)' || regex)
    ORDER BY length(pattern) DESC, pattern DESC LIMIT 1
) AS hit ON true
