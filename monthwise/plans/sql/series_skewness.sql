WITH centred AS (
    SELECT agency_name, indicator_name, monthly_actual AS x,
        x - avg(x) OVER series AS raw, ln(1 + x) - avg(ln(1 + x)) OVER series AS logged
    FROM kpi_reports
    WHERE agency_name IS NOT NULL AND indicator_name IS NOT NULL AND isfinite(monthly_actual) AND monthly_actual > -1
    WINDOW series AS (PARTITION BY agency_name, indicator_name)
),
skews AS (
    SELECT agency_name, indicator_name, count(*) AS n, max(x) AS max_actual,
        avg(pow(raw, 3)) / pow(avg(pow(raw, 2)), 1.5) AS skew_raw,
        avg(pow(logged, 3)) / pow(avg(pow(logged, 2)), 1.5) AS skew_log,
        abs(skew_raw) - abs(skew_log) AS improvement
    FROM centred
    GROUP BY agency_name, indicator_name
    HAVING n >= 3 AND min(x) < max(x)
)
SELECT *,
    max_actual > 1000 AND row_number()
        OVER (sizes ORDER BY round(improvement, 9) DESC, agency_name, indicator_name) <= 5 AS most_improved,
    max_actual > 1000 AND row_number() OVER (sizes ORDER BY round(improvement, 9), agency_name, indicator_name) <= 5
        AS least_improved
FROM skews
WINDOW sizes AS (PARTITION BY max_actual > 1000)
