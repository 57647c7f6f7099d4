WITH rules (action, site, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
patterns AS (SELECT unnest(['casino', 'poker', 'free-bets', 'cheap-pills', 'viagra', 'porn', 'xxx']) AS word),
parts AS (
    SELECT page_id, url, coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages),
judged AS (
    SELECT *,
           (SELECT arg_max(rules, length(site || prefix)) FROM rules
            WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)) AS best,
           (SELECT first('^' || word || '^' ORDER BY length(word) DESC, word DESC) FROM patterns
            WHERE regexp_matches(lower(url), '(^|[^a-z0-9])' || word || '($|[^a-z0-9])')) AS pattern
    FROM parts)
SELECT page_id, host, path, best.site || best.prefix AS rule,
       coalesce(best.action, if(pattern IS NULL, 'allow', 'block')) AS verdict, pattern
FROM judged
