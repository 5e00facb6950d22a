"""Brute-force DuckDB SQL for the popularity baseline. Trained models have no SQL equivalent."""

from gleaner.plans.clicks.sql import CLICKS

POPULAR_VACANCIES_BASELINE = f"""{CLICKS}, vacancies AS (
    SELECT vacancy_number, count(*) AS popularity FROM trained GROUP BY ALL
), candidates AS (
    SELECT candidate_number, list(vacancy_number) AS seen FROM trained GROUP BY ALL
)
SELECT candidate_number,
    row_number() OVER (PARTITION BY candidate_number ORDER BY popularity DESC, vacancy_number)::INT
        AS rank,
    vacancy_number, popularity
FROM candidates JOIN vacancies ON NOT list_contains(seen, vacancy_number) QUALIFY rank <= 10
"""
