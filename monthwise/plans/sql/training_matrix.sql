WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY yyyy_mm, agency_name, indicator_name) AS row_no,
        row_no <= count(*) OVER () * 4 // 5 AS is_train
    FROM (${examples})
)
SELECT report_id, row_no, is_train, actual AS label,
    if(isfinite(monthly_target), monthly_target,
        coalesce((SELECT median(monthly_target) FROM numbered WHERE is_train AND isfinite(monthly_target)), 0))
            AS monthly_target,
    if(isfinite(ytd_target), ytd_target,
        coalesce((SELECT median(ytd_target) FROM numbered WHERE is_train AND isfinite(ytd_target)), 0)) AS ytd_target,
    m_act_lag1, m_act_lag3, m_act_lag12, m_act_roll3, m_act_roll6, m_act_roll12, year, month, quarter
FROM numbered
