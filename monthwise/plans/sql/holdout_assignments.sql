SELECT report_id,
    if(yyyy_mm < DATE '2015-09-01', 'train', 'test') AS by_date,
    if(epoch(yyyy_mm) <= quantile_cont(epoch(yyyy_mm), 0.8) OVER () + 1e-3, 'train', 'test') AS by_quantile,
    CASE
        WHEN count(*) OVER series < 24 THEN 'skipped'
        WHEN row_number() OVER (series ORDER BY yyyy_mm DESC, report_id DESC) <= 12 THEN 'test'
        ELSE 'train'
    END AS by_series
FROM (${observed})
WINDOW series AS (PARTITION BY agency_name, indicator_name)
