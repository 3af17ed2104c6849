SELECT report_id, agency_name, yyyy_mm, actual AS label, count(*) OVER own AS earlier_examples,
    coalesce(avg(actual) OVER own, avg(actual) OVER everyone) AS agency_mean
FROM (${examples})
WINDOW own AS (PARTITION BY agency_name ORDER BY yyyy_mm RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
    everyone AS (ORDER BY yyyy_mm RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
