"""Click queries in DuckDB SQL, written for readability. Each table is a view of the same name."""

CLICKS = """
WITH clicks AS (
    SELECT * REPLACE (
        CASE WHEN ecom_action = 1 THEN 2 WHEN ecom_action IN (3, 5) THEN 4 ELSE ecom_action END
        AS ecom_action)
    FROM (
        SELECT *, 'train' AS click_set FROM job_clicks_train
        UNION ALL SELECT *, 'val' FROM job_clicks_val
    )
), usable AS (
    SELECT * FROM clicks
    WHERE candidate_number IS NOT NULL AND vacancy_number IS NOT NULL AND ecom_action > 0
), trained AS (
    SELECT DISTINCT candidate_number, vacancy_number FROM usable WHERE click_set = 'train'
), functions AS (
    SELECT function_name,
        (row_number() OVER (ORDER BY count(*) DESC, function_name) - 1)::INT AS function_index,
        count(*) AS n_clicks
    FROM job_clicks_train WHERE function_name IS NOT NULL GROUP BY function_name
)"""

RECODED_CLICKS = f"{CLICKS} SELECT * FROM clicks"
ACTION_HISTOGRAM = (
    f"{CLICKS} SELECT click_set, ecom_action, count(*) AS n FROM clicks GROUP BY ALL"
)
FUNCTION_INDEX = f"{CLICKS} SELECT * FROM functions"
FUNCTION_LABELS = f"{CLICKS} SELECT function_name, function_index FROM functions"

ACTION_WEIGHTS = f"""{CLICKS}
SELECT ecom_action, count(*) AS n,
    (SELECT count(*) FROM job_clicks_train WHERE ecom_action = 6) / count(*) AS weight
FROM clicks WHERE click_set = 'train' AND ecom_action IN (2, 4, 6) GROUP BY ecom_action
"""

INDEXED_CLICKS = f"""{CLICKS}
SELECT click_set, click_id, candidate_number, vacancy_number, function_index, ecom_action
FROM clicks JOIN functions USING (function_name)
"""

INDEXED_VALIDATION_CLICKS = f"""{CLICKS}
SELECT click_id, function_name, function_index
FROM job_clicks_val JOIN functions USING (function_name)
"""

IMPLICIT_RATINGS = f"""{CLICKS}
SELECT click_set, candidate_number, function_index, sum(ecom_action)::BIGINT AS rating
FROM clicks JOIN functions USING (function_name)
WHERE candidate_number IS NOT NULL AND ecom_action IS NOT NULL GROUP BY ALL
"""

APPLICATION_FUNNEL = f"""{CLICKS}, steps AS (
    SELECT *, min(clicked_at) FILTER (ecom_action = 6)
        OVER (PARTITION BY function_name, candidate_number, vacancy_number) AS first_finish
    FROM usable WHERE ecom_action <= 6
), journeys AS (
    SELECT function_name, bool_or(ecom_action = 2) AS clicked, bool_or(ecom_action = 4) AS started,
        bool_or(ecom_action = 6) AS finished,
        bool_or(ecom_action = 4 AND clicked_at <= first_finish) AS started_in_time
    FROM steps GROUP BY function_name, candidate_number, vacancy_number
)
SELECT function_name, count(*) AS n_journeys, count(*) FILTER (clicked) AS n_clicked,
    count(*) FILTER (started) AS n_started, count(*) FILTER (finished) AS n_finished,
    count(*) FILTER (finished AND NOT started_in_time) AS n_finished_unstarted
FROM journeys GROUP BY function_name
"""

COLD_START_COVERAGE = f"""{CLICKS}, flagged AS (
    SELECT *, candidate_number IN (SELECT candidate_number FROM trained) AS old_candidate,
        vacancy_number IN (SELECT vacancy_number FROM trained) AS old_vacancy
    FROM usable NATURAL LEFT JOIN (SELECT *, true AS old_pair FROM trained) WHERE click_set = 'val'
), statuses AS (
    SELECT *, CASE WHEN old_pair THEN 'seen_pair' WHEN old_candidate AND old_vacancy THEN 'new_pair'
        WHEN old_candidate THEN 'new_vacancy' WHEN old_vacancy THEN 'new_candidate'
        ELSE 'both_new' END AS status
    FROM flagged
)
SELECT status, count(*) AS n_clicks, count(DISTINCT (candidate_number, vacancy_number)) AS n_pairs,
    count(DISTINCT candidate_number) AS n_candidates, count(DISTINCT vacancy_number) AS n_vacancies,
    count(*) / (SELECT count(*) FROM statuses) AS click_share
FROM statuses GROUP BY status
"""
