-- weekly_signups: reference SQL (DuckDB) for the report of the same name.
WITH w AS (SELECT CAST(date_trunc('week', registration_date) AS DATE) AS week_start, COUNT(*) AS n FROM runners GROUP BY 1)
SELECT week_start, 'Week ' || CAST(ROW_NUMBER() OVER (ORDER BY week_start) AS VARCHAR) AS number_of_week,
       CAST(n AS BIGINT) AS number_of_registrations
FROM w
