"""DuckDB reference SQL for the crawl queries, written for readability.

Each table is exposed as a view of the same name.
"""

# DuckDB can't decode with U+FFFD replacement, so malformed UTF-8 payloads are hex-encoded and
# split into valid runs and maximal invalid sequences.
_TAIL = "[89AB]."
_THREE_BYTE_START = f"E0[AB].|ED[89].|E[1-9ABCEF]{_TAIL}"
_FOUR_BYTE_START = f"F0[9AB].|F[123]{_TAIL}|F48."
_UTF8_PIECE = (
    f"(?:[0-7].|(?:C[2-9A-F]|D.|{_THREE_BYTE_START}|(?:{_FOUR_BYTE_START}){_TAIL}){_TAIL})+"
    f"|{_THREE_BYTE_START}|(?:{_FOUR_BYTE_START})(?:{_TAIL})?|.."
)
_LINK = r"""<link rel=("stylesheet"|''stylesheet'')[^\n\r\x{85}\x{2028}\x{2029}]*/>"""

_PAGES = rf"""
WITH hosts AS (
    SELECT *, coalesce(split_part(url, '/', 3), '') AS host,
        string_split(rtrim(host, '.'), '.')[-1] AS tld
    FROM crawl_records
), pages AS (
    SELECT *,
        CASE WHEN payload IS NULL THEN '' ELSE coalesce(try(decode(payload)), array_to_string([
            coalesce(try(decode(unhex(piece))), chr(65533))
            FOR piece IN regexp_extract_all(hex(payload), '{_UTF8_PIECE}')], '')) END AS html,
        split_part(html, '<body', 1) AS head,
        regexp_extract_all(head, '{_LINK}') AS links,
        [l FOR l IN links IF regexp_matches(l, 'bootstrap(\.min)?\.css')] AS bootstrap_links,
        len(bootstrap_links) > 0 AS uses
    FROM hosts WHERE contains(content_type, 'text/html')
), country_pages AS (
    SELECT * FROM pages JOIN country_tlds USING (tld)
), domains AS (
    SELECT tld, country, count(DISTINCT host) AS n_sites,
        count(DISTINCT host) FILTER (uses) AS n_bootstrap, n_bootstrap / n_sites AS ratio
    FROM country_pages GROUP BY tld, country
), sightings AS (
    SELECT host, tld, crawl, bool_or(uses) AS uses,
        min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM country_pages GROUP BY ALL
)"""

HTML_RESPONSES = f"{_PAGES} SELECT record_id, url, http_status, content_type FROM pages"
URL_HOSTS = f"{_PAGES} SELECT record_id, url, host FROM hosts"
HOST_TLDS = f"{_PAGES} SELECT host, tld, count(*) AS n_records FROM hosts GROUP BY ALL"
DECODE_PAYLOADS = f"{_PAGES} SELECT record_id, url, html FROM pages"
HTML_HEADS = f"{_PAGES} SELECT record_id, url, head FROM pages"
COUNTRY_PAGES = f"{_PAGES} SELECT record_id, url, host, tld FROM country_pages"
COUNTRY_HTML_PAGES = (
    f"{_PAGES} SELECT record_id, url, host, tld, html FROM country_pages"
)
DISTINCT_SITES = f"{_PAGES} SELECT DISTINCT tld, host FROM country_pages"
BOOTSTRAP_SITES_PER_TLD = (
    f"{_PAGES} SELECT tld, n_bootstrap FROM domains WHERE n_bootstrap > 0"
)
ADOPTION_RATIO = f"{_PAGES} SELECT tld, n_sites, n_bootstrap, ratio FROM domains"
MIN_SUPPORT = f"{_PAGES} SELECT tld, n_sites FROM domains WHERE n_sites >= 100"
QUOTED_REPORT = f"{_PAGES} SELECT country, ratio FROM domains WHERE n_sites >= 100"

BOOTSTRAP_PAGES = f"""{_PAGES}
SELECT record_id, url, bootstrap_links AS links FROM country_pages WHERE uses
"""

COUNTRY_NAME_LOOKUP = f"""{_PAGES}
SELECT DISTINCT tld, coalesce(country, '') AS country FROM pages LEFT JOIN country_tlds USING (tld)
"""

STYLESHEET_LINKS = f"""{_PAGES}
SELECT record_id, url, link_no::INT AS link_no, link, link IN bootstrap_links AS is_bootstrap
FROM (
    SELECT record_id, url, bootstrap_links,
        unnest(links) AS link, generate_subscripts(links, 1) AS link_no
    FROM country_pages
)
"""

SITES_PER_TLD = f"""{_PAGES}
SELECT tld, coalesce(country, '') AS country, count(*) AS n_pages,
    count(DISTINCT host) AS n_sites, count(DISTINCT host) FILTER (uses) AS n_bootstrap
FROM pages LEFT JOIN country_tlds USING (tld) GROUP BY ALL
"""

BOOTSTRAP_RATIO_BY_DOMAIN = f"""{_PAGES}
SELECT row_number() OVER (ORDER BY ratio, tld)::INT AS position, * FROM domains WHERE n_sites >= 100
"""

BOOTSTRAP_RATIO_BY_COUNTRY = f"""{_PAGES}
SELECT row_number() OVER (ORDER BY ratio, country)::INT AS position, *
FROM (
    SELECT country, count(DISTINCT tld)::INT AS n_tlds, count(DISTINCT host) AS n_sites,
        count(DISTINCT host) FILTER (uses) AS n_bootstrap, n_bootstrap / n_sites AS ratio
    FROM country_pages GROUP BY country HAVING n_sites >= 100
)
"""

BOOTSTRAP_RATIO_NORMALIZED_HOSTS = rf"""{_PAGES}, sites AS (
    SELECT uses,
        split_part(string_split(regexp_split_to_array(host, '[?#]')[1], '@')[-1], ':', 1) AS name,
        translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_replace(rtrim(lowered, '.'), '^www\.', '') AS site
    FROM pages
)
SELECT tld, country, count(DISTINCT site) AS n_sites,
    count(DISTINCT site) FILTER (uses) AS n_bootstrap, n_bootstrap / n_sites AS ratio
FROM sites JOIN country_tlds ON tld = string_split(site, '.')[-1]
GROUP BY tld, country HAVING n_sites >= 100
"""

BOOTSTRAP_RATIO_INTERVALS = f"""{_PAGES}, terms AS (
    SELECT *, 1.96::DOUBLE ^ 2 / n_sites AS zzn, ratio + zzn / 2 AS centre,
        sqrt(zzn * ratio * (1 - ratio) + zzn * zzn / 4) AS spread
    FROM domains
)
SELECT tld, n_sites, n_bootstrap,
    if(n_bootstrap = 0, 0, (centre - spread) / (1 + zzn)) AS ratio_low,
    if(n_bootstrap = n_sites, 1, (centre + spread) / (1 + zzn)) AS ratio_high
FROM terms
"""

PAGE_VERSUS_SITE_RATIO = f"""{_PAGES}
SELECT tld, sum(n)::BIGINT AS n_pages, count(*) AS n_sites, sum(hits) / sum(n) AS page_ratio,
    avg((hits > 0)::INT) AS site_ratio, first(host ORDER BY n DESC, host) AS largest_host,
    max(n) / sum(n) AS largest_share
FROM (SELECT tld, host, count(*) AS n, count_if(uses) AS hits FROM country_pages GROUP BY ALL)
GROUP BY tld
"""

BOOTSTRAP_DETECTION_GAP = rf"""{_PAGES}, tags AS (
    SELECT tld, host, uses,
        translate(html, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        split_part(regexp_replace(lowered, '(?s)<!--.*?-->', '', 'g'), '<body', 1) AS live_head,
        [tag FOR tag IN regexp_extract_all(live_head, '<link[^>]*>')
            IF contains(tag, 'stylesheet') AND regexp_matches(tag, 'bootstrap(\.min)?\.css')
        ] AS hits
    FROM country_pages
)
SELECT tld, count(*) AS n_sites, count(*) FILTER (s AND t) AS n_both,
    count(*) FILTER (s AND NOT t) AS n_strict_only, count(*) FILTER (t AND NOT s) AS n_tolerant_only
FROM (SELECT tld, host, bool_or(uses) AS s, bool_or(len(hits) > 0) AS t FROM tags GROUP BY ALL)
GROUP BY tld
"""

BOOTSTRAP_VERSIONS = rf"""{_PAGES}
SELECT tld, coalesce(nullif(regexp_extract(link,
        '(?:bootstrap[-/@]|bootstrap\.css\?ver=|bootstrap\.min\.css\?ver=)(\d+(\.\d+)+)', 1), ''),
    'unknown') AS version, count(DISTINCT host) AS n_sites
FROM (SELECT tld, host, unnest(bootstrap_links) AS link FROM country_pages) GROUP BY ALL
"""

TOP_STYLESHEETS_PER_TLD = f"""{_PAGES}, runs AS (
    SELECT tld, host, unnest(regexp_extract_all(link, '[A-Za-z0-9._-]+')) AS sheet
    FROM (SELECT tld, host, unnest(links) AS link FROM country_pages)
), sheets AS (
    SELECT tld, sheet, count(DISTINCT host) AS n FROM runs WHERE sheet LIKE '%.css' GROUP BY ALL
)
SELECT tld, row_number() OVER (PARTITION BY tld ORDER BY n DESC, sheet)::INT AS rank,
    sheet, n AS n_sites, n / domains.n_sites AS share
FROM sheets JOIN domains USING (tld) QUALIFY rank <= 10
"""

BOOTSTRAP_TREND_BY_CRAWL = f"""{_PAGES}
SELECT *, lag(ratio) OVER (PARTITION BY tld ORDER BY crawl) AS previous_ratio
FROM (
    SELECT tld, crawl, count(*) AS n_sites, count(*) FILTER (uses) AS n_bootstrap,
        n_bootstrap / n_sites AS ratio
    FROM sightings GROUP BY tld, crawl
)
"""

EXACT_SITES_PER_TLD_AND_CRAWL = f"""{_PAGES}
SELECT tld, crawl, count(DISTINCT host) AS n_sites,
    count(DISTINCT host) FILTER (uses) AS n_bootstrap
FROM country_pages GROUP BY GROUPING SETS ((tld, crawl), (tld))
"""

SITE_ADOPTION_CHANGES = f"""{_PAGES}
SELECT host, tld, lag(crawl) OVER by_crawl AS from_crawl, crawl AS to_crawl,
    if(uses, 'adopted', 'dropped') AS direction
FROM sightings WINDOW by_crawl AS (PARTITION BY host ORDER BY crawl)
QUALIFY uses <> lag(uses) OVER by_crawl
"""

SITE_TABLE_UPSERT = f"""{_PAGES}
SELECT host, tld, min(first_seen) AS first_seen, max(last_seen) AS last_seen,
    count(*)::INT AS n_crawls, max(crawl) AS last_crawl, arg_max(uses, crawl) AS uses_bootstrap
FROM sightings GROUP BY ALL
"""

SITE_REDIRECT_GROUPS = """
WITH RECURSIVE redirects AS (
    SELECT split_part(url, '/', 3) AS a, split_part(redirect_to, '/', 3) AS b
    FROM crawl_records
    WHERE http_status IN (301, 308) AND a <> b AND a <> '' AND b <> ''
        AND regexp_matches(url, '^https?://') AND regexp_matches(redirect_to, '^https?://')
), links AS (
    SELECT a, b FROM redirects UNION SELECT b, a FROM redirects
), reached (host, other) AS (
    SELECT a, a FROM links UNION SELECT host, b FROM reached JOIN links ON other = a
)
SELECT host, min(other) AS group_host, count(*) AS group_size FROM reached GROUP BY host
"""

BOOTSTRAP_RATIO_MERGED_REDIRECTS = f"""{_PAGES}
SELECT tld, country, count(DISTINCT coalesce(group_host, host)) AS n_sites,
    count(DISTINCT coalesce(group_host, host)) FILTER (uses) AS n_bootstrap,
    n_bootstrap / n_sites AS ratio
FROM country_pages LEFT JOIN ({SITE_REDIRECT_GROUPS}) USING (host)
GROUP BY tld, country HAVING n_sites >= 100
"""

RESPONSE_SIZES = """
SELECT crawl, content_type, lower(split_part(nullif(content_type, ''), ';', 1)) AS mime,
    octet_length(payload) AS size
FROM crawl_records WHERE warc_type = 'response'
"""

MIME_TYPE_PROFILE = f"""
SELECT crawl, mime, count(*) AS n_records, sum(coalesce(size, 0))::BIGINT AS total_bytes,
    max(coalesce(size, 0)) AS max_bytes,
    count(*) / sum(count(*)) OVER (PARTITION BY crawl) AS record_share,
    count(*) FILTER (contains(content_type, 'text/html')) AS n_as_html
FROM ({RESPONSE_SIZES}) GROUP BY crawl, mime
"""
