WITH gaps AS (
    SELECT known.agency_name, known.indicator_name, year(known.yyyy_mm)::INT AS year, month(known.yyyy_mm) AS month,
        if(isfinite(known.monthly_target) AND known.monthly_target <> 0, actual - known.monthly_target, NULL)
            * if(desired_change = 'Decrease', -1, 1) AS gap
    FROM (${history}) AS known
    JOIN kpi_reports USING (report_id)
), misses AS (
    SELECT *, month - row_number() OVER (PARTITION BY agency_name, indicator_name, year ORDER BY month) AS run
    FROM gaps
    WHERE gap < 0
), runs AS (
    SELECT agency_name, indicator_name, year, max(length) AS longest
    FROM (SELECT agency_name, indicator_name, year, run, count(*) AS length FROM misses GROUP BY ALL)
    GROUP BY ALL
), years AS (
    SELECT agency_name, indicator_name, year, count(*) AS months, count(gap) AS targeted,
        count(*) FILTER (gap >= 0) AS met, avg(gap) AS mean_gap
    FROM gaps
    GROUP BY ALL
)
SELECT agency_name, indicator_name, year, months, targeted, met, 100 * met / nullif(targeted, 0) AS met_pct, mean_gap,
    coalesce(longest, 0)::INT AS longest_miss_run,
    100 * sum(met) OVER agency / nullif(sum(targeted) OVER agency, 0) AS agency_met_pct
FROM years
LEFT JOIN runs USING (agency_name, indicator_name, year)
WINDOW agency AS (PARTITION BY agency_name, year)
