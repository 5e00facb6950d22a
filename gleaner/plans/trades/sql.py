"""The trade queries in DuckDB SQL, written for readability. Tables are views of the same name."""

SALES = r"""
WITH lines AS (
    SELECT *, regexp_split_to_array(line, '[ \t\n\x0B\f\r]+') AS tokens,
        try_cast(regexp_extract(tokens[6], '^[+-]?\d+$') AS INT)::BIGINT AS price
    FROM trade_feed
), sales AS (
    SELECT line_id, received_at, sent_at, tokens[1] AS material, tokens[2] AS item, price
    FROM lines WHERE price IS NOT NULL
), window_totals AS (
    SELECT floor(epoch_us(received_at) / 5e6)::BIGINT * 5 + ahead AS window_end, material,
        sum(price)::BIGINT AS gold, count(*) AS n_sold
    FROM (SELECT *, unnest([5, 10]) AS ahead FROM sales) GROUP BY ALL
), leaders AS (
    SELECT window_end,
        row_number() OVER (PARTITION BY window_end ORDER BY gold DESC, material)::INT AS rank,
        material, gold
    FROM window_totals QUALIFY rank <= 3
)"""

PARSED_SALES = f"{SALES} SELECT * FROM sales"
MATERIAL_SALE_COUNT = f"{SALES} SELECT count(*) AS n FROM sales WHERE material = 'rune'"
TOP_K_PER_WINDOW = f"{SALES} SELECT * FROM leaders"

GOLD_FOR_ITEM = f"""{SALES}
SELECT coalesce(sum(price), 0)::BIGINT AS gold FROM sales WHERE item = 'sword'
"""

GOLD_PER_ITEM = f"""{SALES}
SELECT item, sum(price)::BIGINT AS gold, count(*) AS n_sold FROM sales GROUP BY item
"""

TRADE_TOTALS_BY_MATERIAL_AND_ITEM = f"""{SALES}
SELECT ['pair', 'material', 'item', 'all'][grouping(material, item) + 1] AS level, material, item,
    count(*) AS n_sold, coalesce(sum(price), 0)::BIGINT AS gold
FROM sales GROUP BY CUBE (material, item)
"""

MATERIAL_LEAD_SUMMARY = f"""{SALES}, runs AS (
    SELECT material, rank, count(*) AS length
    FROM (
        SELECT *,
            window_end - 5 * row_number() OVER (PARTITION BY material, rank ORDER BY window_end)
                AS run
        FROM leaders
    )
    GROUP BY material, rank, run
)
SELECT material, sum(length)::BIGINT AS n_top3, sum(if(rank = 1, length, 0))::BIGINT AS n_first,
    max(if(rank = 1, length, 0)) AS longest_lead
FROM runs GROUP BY material
"""

WINDOW_SIZE_LOAD = f"""{SALES}, windows AS (
    SELECT window_seconds, count(*) AS n,
        (floor(epoch_us(received_at) / 1e6 / window_seconds)::BIGINT + 1) * window_seconds AS ending
    FROM (SELECT *, unnest([5, 10, 30, 60]) AS window_seconds FROM sales) GROUP BY ALL
)
SELECT window_seconds, count(*) AS n_windows, avg(n) AS mean_sales, max(n) AS max_sales,
    first(ending ORDER BY n DESC, ending) AS busiest_end
FROM windows GROUP BY window_seconds
"""
