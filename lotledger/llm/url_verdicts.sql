WITH rules(verdict, host, path, listed) AS (
    VALUES ('allow', 'org', '/', true), ('block', 'example.org', '/es/', true), ('block', 'example.org', '/en/1', true),
           ('allow', 'com', '/fr/', true), ('block', 'com', '/de/', true),
           ('block', 'ads.*', '', false), ('block', 'ads-*.*', '', false), ('block', '*-track.*', '', false),
           ('block', '*casino*.*', '', false), ('block', 'adult-?.*', '', false), ('block', 'xxx', '', false),
           ('block', '*', '/wp-admin/', false), ('block', '*', '/*/wp-admin/', false)
), parts AS (
    -- This states the result for URLs whose host and path are written in canonical form.
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), fitting AS (
    SELECT p.*, r.verdict, r.listed, r.host || r.path AS rule
    FROM parts p
    LEFT JOIN rules r ON ('.' || p.host) GLOB ('*.' || r.host) AND p.path GLOB (r.path || '*')
)
SELECT page_id, host, path,
       first(fitting.rule ORDER BY length(fitting.rule) DESC) FILTER (listed) AS rule,
       coalesce(first(fitting.verdict ORDER BY listed DESC, length(fitting.rule) DESC), 'allow') AS verdict,
       host || path AS canonical_url,
       first(fitting.rule ORDER BY length(fitting.rule) DESC, fitting.verdict DESC, fitting.rule) AS canonical_rule
FROM fitting
GROUP BY page_id, host, path
