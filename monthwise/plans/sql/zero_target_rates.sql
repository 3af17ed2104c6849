WITH rates AS (SELECT *, round_even(10000 * unset_count / row_count, 0) AS points FROM (${target_states})),
placed AS (SELECT *, quantile_cont(points, 0.25) OVER () AS q1, quantile_cont(points, 0.75) OVER () AS q3 FROM rates)
SELECT agency_name, row_count, unset_count, points / 100 AS rate_pct,
    CASE WHEN points > q3 THEN 'high' WHEN points < q1 THEN 'low' ELSE 'normal' END AS band,
    points > q3 + 1.5 * (q3 - q1) OR points < q1 - 1.5 * (q3 - q1) AS is_extreme,
    100 * sum(unset_count) OVER () / sum(row_count) OVER () AS overall_pct,
    max(rate_pct) OVER () - min(rate_pct) OVER () AS range_pct,
    100 * stddev_samp(rate_pct) OVER () / nullif(avg(rate_pct) OVER (), 0) AS variation_pct,
    coalesce(stddev_samp(rate_pct) OVER () > 5, false) AS is_uneven
FROM placed
