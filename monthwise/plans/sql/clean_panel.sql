WITH numbers AS (
    SELECT row_id, agency_name, indicator_name, frequency,
        CASE
            WHEN regexp_full_match(yyyy_mm, '\d{4}-\d{1,2}') THEN try_cast(yyyy_mm || '-01' AS DATE)
            WHEN regexp_full_match(yyyy_mm, '\d{4}-\d\d-\d\d') THEN date_trunc('month', try_cast(yyyy_mm AS DATE))::DATE
        END AS yyyy_mm,
        [
            if(regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(try_cast(t AS DOUBLE)),
                try_cast(t AS DOUBLE), NULL)
            FOR t IN [monthly_actual, monthly_target, ytd_actual, ytd_target]
        ] AS x,
        agency_name IS NOT NULL AND indicator_name IS NOT NULL AS is_named
    FROM kpi_raw
)
SELECT row_id, agency_name, indicator_name, yyyy_mm,
    if((SELECT count(DISTINCT frequency) FROM kpi_raw) > 1, frequency, NULL) AS frequency,
    x[1] AS monthly_actual,
    coalesce(x[2], median(x[2]) FILTER (is_named AND x[2] <> 0) OVER series) AS monthly_target,
    x[3] AS ytd_actual,
    coalesce(x[4], median(x[4]) FILTER (is_named AND x[4] <> 0) OVER series) AS ytd_target,
    if(min(coalesce(x[1], -1)) OVER () >= 0 AND max(x[1]) OVER () > 1000, ln(1 + x[1]), NULL) AS monthly_actual_log1p,
    if(min(coalesce(x[3], -1)) OVER () >= 0 AND max(x[3]) OVER () > 1000, ln(1 + x[3]), NULL) AS ytd_actual_log1p
FROM numbers
WINDOW series AS (PARTITION BY agency_name, indicator_name)
