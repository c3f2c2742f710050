"""DuckDB SQL reference implementations of some of ``queries``, without sketches or indexes, for comparison in tests."""

DOCUMENTS_WITHOUT_BOILERPLATE = """
WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS core
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split)
),
widespread AS (
    SELECT core FROM (SELECT DISTINCT core, source FROM lines) WHERE core != '' GROUP BY 1 HAVING count(*) >= 5
),
cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (w.core IS NULL), '') AS text,
           count(w.core) AS n_removed_lines
    FROM lines LEFT JOIN widespread w ON lines.core = w.core GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

PAGE_URL_VERDICTS = r"""
WITH parts AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path,
           host || coalesce(regexp_extract(url, '(?s)://[^/?#]*(.*)', 1), '') AS address
    FROM pages
),
sites(site, prefix, verdict) AS (VALUES
    ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
),
patterns(pattern, regex) AS (
    SELECT '^' || word || '^', '(^|[^A-Za-z0-9])' || word || '($|[^A-Za-z0-9])'
    FROM unnest(['bets', 'betting', 'casino', 'porn', 'xxx']) t(word)
    UNION ALL
    SELECT '||' || word || '^', '^([^/?#]*\.)?' || word || '($|[^A-Za-z0-9])'
    FROM unnest(['adult', 'spam', 'ads']) t(word)
    UNION ALL VALUES
    ('-pills.', '-pills\.'), ('/wp-login.php', '/wp-login\.php'), ('^sessionid=', '(^|[^A-Za-z0-9])sessionid='),
    ('/download/*.exe|', '(?s)/download/.*\.exe$')
),
by_site AS (
    SELECT page_id, site || prefix AS rule, verdict
    FROM parts JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
),
by_pattern AS (
    SELECT page_id, max(pattern) AS pattern
    FROM parts ANTI JOIN by_site USING (page_id) JOIN patterns ON regexp_matches(address, regex) GROUP BY 1
)
SELECT page_id, host, path, rule, coalesce(verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict, pattern
FROM parts LEFT JOIN by_site USING (page_id) LEFT JOIN by_pattern USING (page_id)
"""
