-- weekly_signups_anchored: reference SQL (DuckDB) for the report of the same name.
WITH p AS (
    SELECT CAST(floor(date_diff('day', DATE '2024-01-01', registration_date) / 7.0) AS INTEGER) + 1 AS period
    FROM runners
)
SELECT period, 'Week ' || CAST(period AS VARCHAR) AS number_of_week, CAST(COUNT(*) AS BIGINT) AS number_of_registrations
FROM p GROUP BY period
