WITH rules (site, folder, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), by_site AS (
    SELECT page_id, host, path, site || folder AS rule, verdict
    FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, folder)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || folder) DESC) = 1
), spam (word) AS (
    VALUES ('adult'), ('bets'), ('casino'), ('pills'), ('poker'), ('porn'), ('spam'), ('viagra'), ('xxx')
), suffixes (suffix) AS (
    VALUES ('apk'), ('dmg'), ('exe'), ('iso'), ('mp?'), ('zip')
), by_pattern AS (
    SELECT *, CASE WHEN rule IS NULL THEN coalesce(
        '*' || (SELECT min(word) FROM spam WHERE contains(host, word)) || if(path = '', '*', '*/**'),
        '*/**.' || (SELECT min(suffix) FROM suffixes
                    WHERE regexp_matches(path, '\.' || replace(suffix, '?', '[^/]') || '$'))
    ) END AS pattern
    FROM by_site
)
SELECT page_id, host, path, rule, coalesce(verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict, pattern
FROM by_pattern
