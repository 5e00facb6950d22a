"""DuckDB reference SQL for the street art queries, using all-pairs joins for readability."""

from gleaner.functions.coordinates import (
    LAT0,
    LAT_TERMS,
    LON0,
    LON_TERMS,
    X_TERMS,
    Y_TERMS,
)


def _polynomial_sql(terms: tuple, a: str, b: str) -> str:
    return " + ".join(
        f"{c}::DOUBLE * pow({a}, {p}) * pow({b}, {q})" for p, q, c in terms
    )


def _parse_dutch_number_sql(column: str) -> str:
    prefix = f"regexp_extract({column}, '^-?[0-9.]*(,[0-9]+)?')"
    return f"coalesce(try_cast(replace(replace({prefix}, '.', ''), ',', '.') AS DOUBLE), 0)"


def _parse_decimal_sql(column: str) -> str:
    text = f"replace(trim({column}, ' '), ',', '.')"
    number = f"try_cast({text} AS DOUBLE)"
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"if(regexp_full_match({text}, '{pattern}') AND isfinite({number}), {number}, NULL)"


def _proximity_condition(left: str, right: str, margin: int) -> str:
    """Build the proximity join predicate. The redundant BETWEEN lets DuckDB use a range join."""
    return " AND ".join(
        f"abs({left}.{axis} - {right}.{axis}) < {margin} AND {left}.{axis} "
        f"BETWEEN {right}.{axis} - {margin + 1} AND {right}.{axis} + {margin + 1}"
        for axis in "xy"
    )


_FROM_RD = "(x - 155000) / 1e5", "(y - 463000) / 1e5"
_FROM_DEGREES = f"0.36 * (lat - {LAT0})", f"0.36 * (lon - {LON0})"

POINTS = rf"""
WITH RECURSIVE parsed_addresses AS (
    SELECT address_id, nullif(straat, '') AS street, nullif(wijk_oms, '') AS quarter,
        {_parse_dutch_number_sql("x_coord")} AS x, {_parse_dutch_number_sql("y_coord")} AS y
    FROM city_addresses
), addresses AS (
    SELECT *, {LAT0} + ({_polynomial_sql(LAT_TERMS, *_FROM_RD)}) / 3600 AS lat,
        {LON0} + ({_polynomial_sql(LON_TERMS, *_FROM_RD)}) / 3600 AS lon
    FROM parsed_addresses WHERE x <> 0 AND y <> 0 AND isfinite(x) AND isfinite(y)
), parsed_artworks AS (
    SELECT artwork_id, nullif(naam, '') AS naam,
        try_cast(regexp_extract(bouwjaar, '^ *[+-]?\d+ *$') AS INT) AS bouwjaar,
        {_parse_decimal_sql("latitude")} AS lat, {_parse_decimal_sql("longitude")} AS lon
    FROM street_artworks
), artworks AS (
    SELECT *, 155000 + ({_polynomial_sql(X_TERMS, *_FROM_DEGREES)}) AS x,
        463000 + ({_polynomial_sql(Y_TERMS, *_FROM_DEGREES)}) AS y
    FROM parsed_artworks WHERE bouwjaar IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
), pairs AS (
    SELECT artwork_id, address_id, naam, bouwjaar, street, quarter,
        greatest(abs(w.x - a.x), abs(w.y - a.y)) AS gap
    FROM artworks w JOIN addresses a ON {_proximity_condition("w", "a", 40)}
), matches AS (
    SELECT naam, quarter, min(bouwjaar) AS jaar, count(DISTINCT artwork_id) AS n_artworks
    FROM pairs WHERE gap < 10 GROUP BY ALL
)"""

RENAMED_ADDRESSES = """
SELECT address_id, nullif(straat, '') AS street, nullif(wijk_oms, '') AS quarter,
    nullif(x_coord, '') AS x, nullif(y_coord, '') AS y
FROM city_addresses
"""
PARSED_ADDRESSES = f"{POINTS} SELECT * FROM parsed_addresses"
LOCATED_ADDRESSES = f"{POINTS} SELECT * EXCLUDE (lat, lon) FROM addresses"
ADDRESSES_IN_DEGREES = f"{POINTS} SELECT address_id, x, y, lat, lon FROM addresses"
PARSED_ARTWORKS = f"{POINTS} SELECT * FROM parsed_artworks"
LOCATED_ARTWORKS = f"{POINTS} SELECT * EXCLUDE (x, y) FROM artworks"
ARTWORKS_IN_METRES = f"{POINTS} SELECT artwork_id, lat, lon, x, y FROM artworks"
PROXIMITY_JOIN = f"{POINTS} SELECT * EXCLUDE (gap) FROM pairs WHERE gap < 10"
ARTWORK_QUARTER_YEAR = f"{POINTS} SELECT naam, quarter, jaar FROM matches"

NAMES_AND_STREETS_PER_QUARTER = f"""{POINTS}
SELECT quarter, count(DISTINCT street) AS n_streets, count(DISTINCT naam) AS n_names,
    min(jaar) AS jaar
FROM addresses JOIN matches USING (quarter) GROUP BY quarter
"""

QUARTERS_WITHOUT_ARTWORKS = f"""{POINTS}
SELECT DISTINCT quarter FROM addresses ANTI JOIN matches USING (quarter)
"""

QUARTERS_NOT_IN = f"{QUARTERS_WITHOUT_ARTWORKS} WHERE quarter IS NOT NULL"

OLDEST_YEAR_PER_QUARTER = f"""{POINTS}
SELECT quarter, min(bouwjaar) AS jaar FROM pairs WHERE gap < 20 GROUP BY quarter
"""

QUARTERS_BY_OLDEST_YEAR = f"""
SELECT row_number() OVER (ORDER BY jaar, quarter NULLS FIRST) AS position, *
FROM ({OLDEST_YEAR_PER_QUARTER})
"""

OLDEST_ARTWORK_PER_QUARTER = f"""{POINTS}
SELECT *, count(*) OVER (PARTITION BY quarter, bouwjaar) AS n_tied
FROM (SELECT DISTINCT quarter, artwork_id, naam, bouwjaar FROM pairs WHERE gap < 20)
QUALIFY row_number() OVER (PARTITION BY quarter ORDER BY bouwjaar, artwork_id) = 1
"""

UNMATCHED_ARTWORKS = f"""{POINTS}
SELECT artwork_id, naam, bouwjaar FROM artworks ANTI JOIN matches USING (naam)
"""

UNMATCHED_YEAR_SUMMARY = f"""
SELECT count(*) AS n, avg(bouwjaar) AS mean_year, stddev_samp(bouwjaar) AS stddev_year,
    min(bouwjaar) AS min_year, max(bouwjaar) AS max_year
FROM ({UNMATCHED_ARTWORKS})
"""

QUARTER_ART_PROFILE = f"""{POINTS}, sizes AS (
    SELECT quarter, count(*) AS n_addresses,
        count(*) FILTER (address_id IN (SELECT address_id FROM pairs WHERE gap < 10)) AS n_near_art
    FROM addresses GROUP BY quarter
), placed AS (
    SELECT DISTINCT quarter, artwork_id, bouwjaar FROM pairs WHERE gap < 10
)
SELECT sizes.*, count(artwork_id) AS n_artworks, min(bouwjaar) AS min_year,
    median(bouwjaar::DOUBLE) AS median_year, max(bouwjaar) AS max_year
FROM sizes LEFT JOIN placed ON sizes.quarter IS NOT DISTINCT FROM placed.quarter GROUP BY ALL
"""

MATCH_RATE_BY_MARGIN = f"""{POINTS}
SELECT margin, count(gap) AS n_pairs, count(DISTINCT artwork_id) AS n_matched,
    (SELECT count(*) FROM artworks) - n_matched AS n_unmatched,
    (SELECT count(*) FROM (
        SELECT artwork_id FROM pairs WHERE gap < margin
        GROUP BY artwork_id HAVING count(DISTINCT quarter) > 1)) AS n_ambiguous,
    count(DISTINCT quarter) AS n_quarters
FROM (VALUES (5), (10), (20), (40)) margins (margin) LEFT JOIN pairs ON gap < margin
GROUP BY margin
"""

NEAREST_ADDRESS = f"""{POINTS}, closest AS (
    SELECT artwork_id, address_id, street, quarter,
        sqrt((w.x - a.x) ^ 2 + (w.y - a.y) ^ 2) AS distance_m
    FROM artworks w JOIN addresses a ON {_proximity_condition("w", "a", 250)} WHERE distance_m < 250
    QUALIFY row_number() OVER (PARTITION BY artwork_id ORDER BY distance_m, address_id) = 1
)
SELECT artwork_id, address_id, street, quarter, distance_m
FROM artworks LEFT JOIN closest USING (artwork_id)
"""

ARTWORK_CLUSTERS = f"""{POINTS}, links AS (
    SELECT a.artwork_id AS here, b.artwork_id AS there, b.bouwjaar
    FROM artworks a JOIN artworks b ON {_proximity_condition("a", "b", 20)}
), reached (artwork_id, other, built) AS (
    SELECT artwork_id, artwork_id, bouwjaar FROM artworks
    UNION SELECT artwork_id, there, bouwjaar FROM reached JOIN links ON other = here
)
SELECT artwork_id, min(other) AS cluster_id, count(*) AS cluster_size, min(built) AS oldest_year
FROM reached GROUP BY artwork_id
"""

QUARTER_FILL_FROM_NEIGHBOURS = f"""{POINTS}, links AS (
    SELECT a.address_id AS here, b.address_id AS there
    FROM addresses a JOIN addresses b ON {_proximity_condition("a", "b", 20)} WHERE b.quarter IS NULL
), reached (address_id, quarter, hops) USING KEY (address_id) AS (
    SELECT address_id, quarter, 0 FROM addresses WHERE quarter IS NOT NULL
    UNION ALL
    SELECT there, min(quarter), min(hops) + 1 FROM reached JOIN links ON address_id = here
    WHERE there NOT IN (SELECT address_id FROM recurring.reached) GROUP BY there
)
SELECT address_id, reached.quarter, hops
FROM addresses LEFT JOIN reached USING (address_id) WHERE addresses.quarter IS NULL
"""

GEO_REJECT_REPORT = f"""{POINTS}, faults (source, row_id, bad_column, raw) AS (
    SELECT 'address', address_id, 'x_coord', x_coord
    FROM city_addresses JOIN parsed_addresses USING (address_id) WHERE x = 0 OR isinf(x)
    UNION ALL SELECT 'address', address_id, 'y_coord', y_coord
    FROM city_addresses JOIN parsed_addresses USING (address_id) WHERE y = 0 OR isinf(y)
    UNION ALL SELECT 'artwork', artwork_id, 'bouwjaar', s.bouwjaar
    FROM street_artworks s JOIN parsed_artworks p USING (artwork_id) WHERE p.bouwjaar IS NULL
    UNION ALL SELECT 'artwork', artwork_id, 'latitude', latitude
    FROM street_artworks JOIN parsed_artworks USING (artwork_id) WHERE lat IS NULL
    UNION ALL SELECT 'artwork', artwork_id, 'longitude', longitude
    FROM street_artworks JOIN parsed_artworks USING (artwork_id) WHERE lon IS NULL
)
SELECT source, row_id, bad_column, if(raw <> '', 'invalid', 'missing') AS reason,
    nullif(raw, '') AS raw_value
FROM faults
"""
