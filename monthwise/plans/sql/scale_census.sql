WITH maxima AS (
    SELECT max(monthly_actual) AS highest FROM kpi_reports
    WHERE agency_name IS NOT NULL AND indicator_name IS NOT NULL AND isfinite(monthly_actual) AND monthly_actual > -1
    GROUP BY agency_name, indicator_name
),
counts AS (
    SELECT threshold, (SELECT count(*) FROM maxima) AS series_total,
        (SELECT count(*) FROM maxima WHERE highest > threshold) AS series_above
    FROM (SELECT unnest([100, 500, 1000, 5000]) AS threshold)
)
SELECT *, 100 * series_above / nullif(series_total, 0) AS share_pct,
    threshold = if((SELECT count(*) FROM maxima WHERE highest > 1000) >= 5, 1000, 100) AS is_chosen
FROM counts
