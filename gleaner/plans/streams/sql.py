"""DuckDB batch queries that reproduce the final results of the streaming jobs."""

from gleaner.plans.clicks.sql import CLICKS
from gleaner.plans.geo.sql import POINTS
from gleaner.plans.text.sql import WORDS
from gleaner.plans.trades.sql import SALES

STREAM_TRANSACTIONS = f"{SALES} SELECT * EXCLUDE (sent_at) FROM sales"
STREAM_SLIDING_SUM = f"{SALES} SELECT * FROM window_totals"
STREAM_TOP_MATERIALS = f"{SALES} SELECT * FROM leaders"
STREAM_CLOSED_WINDOW_LEADERS = STREAM_TOP_MATERIALS
STREAM_WORD_COUNT = f"{WORDS} SELECT word, n FROM counts"
STREAM_ARTWORK_MATCHES = f"{POINTS} SELECT * FROM matches"

STREAM_QUARANTINED_LINES = f"""{SALES}
SELECT line_id, received_at, sent_at, line FROM lines WHERE price IS NULL
"""

STREAM_EVENT_TIME_GOLD = f"""{SALES}
SELECT floor(epoch_us(sent_at) / 5e6)::BIGINT * 5 + ahead AS window_end, material,
    sum(price)::BIGINT AS gold, count(*) AS n_sold
FROM (SELECT *, unnest([5, 10]) AS ahead FROM (SELECT DISTINCT * FROM sales))
WHERE abs(epoch_us(sent_at) - epoch_us(received_at)) <= 30e6 GROUP BY ALL
"""

STREAM_ITEM_TOTALS_UPSERT = f"""{SALES}
SELECT material, item, count(*) AS n_sold, sum(price)::BIGINT AS gold,
    last(price ORDER BY received_at, line_id) AS last_price, max(received_at) AS last_received_at
FROM sales GROUP BY ALL
"""

STREAM_VACANCY_RATINGS = f"""{CLICKS}
SELECT candidate_number, vacancy_number, sum(ecom_action)::BIGINT AS rating,
    count(*) AS n_clicks, max(clicked_at) AS last_clicked_at
FROM usable GROUP BY ALL
"""
