WITH lines AS (
    SELECT agency_name, indicator_name, max(yyyy_mm) AS latest, max(place) AS last_place,
        if(count(*) > 1, regr_slope(actual, place), 0) AS slope, avg(actual) - slope * avg(place) AS intercept
    FROM (
        SELECT *, row_number() OVER (PARTITION BY agency_name, indicator_name ORDER BY yyyy_mm) - 1 AS place
        FROM (${history})
    )
    GROUP BY agency_name, indicator_name
)
SELECT agency_name, indicator_name, step, (latest + to_months(step))::DATE AS yyyy_mm,
    greatest(0, intercept + slope * (last_place + step)) AS prediction,
    CASE WHEN step < 24 THEN 'short' WHEN step < 48 THEN 'medium' ELSE 'long' END AS horizon_class
FROM (SELECT *, unnest(range(1, 61))::INT AS step FROM lines)
