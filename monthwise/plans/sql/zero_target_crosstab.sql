WITH scopes AS (
    SELECT 'agency' AS scope, * FROM (${target_states})
    UNION ALL
    SELECT 'all', '', coalesce(sum(row_count), 0), coalesce(sum(unset_count), 0) FROM (${target_states})
)
SELECT scope, agency_name, unnest(['unset', 'set', 'all']) AS target_state,
    unnest([unset_count, row_count - unset_count, row_count])::BIGINT AS row_count
FROM scopes
