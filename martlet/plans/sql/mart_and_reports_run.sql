-- The four standard reports, one row per cell.
-- uses: segment_bounds, segment_summary, top_customers, region_stats, first_order_cohorts
WITH numbered AS (
    SELECT 'segment_summary' AS report, to_json(r) AS cells,
           row_number() OVER (ORDER BY (SELECT fewest FROM segment_bounds WHERE label = segment) NULLS LAST) AS place
    FROM (SELECT COLUMNS(*)::VARCHAR FROM segment_summary) r
    UNION ALL
    SELECT 'top_customers', to_json(r), row_number() OVER (
               ORDER BY avg_order_cost::DECIMAL(20, 2) DESC NULLS FIRST, try_cast(user_id AS BIGINT), user_id, region)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM top_customers) r
    UNION ALL
    SELECT 'region_stats', to_json(r), row_number() OVER (ORDER BY total_users::BIGINT DESC, region)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM region_stats) r
    UNION ALL
    SELECT 'first_order_cohorts', to_json(r), row_number() OVER (ORDER BY list_position(
               ['Январь', 'Февраль', 'Март', 'Апрель', 'Май', 'Июнь',
                'Июль', 'Август', 'Сентябрь', 'Октябрь', 'Ноябрь', 'Декабрь'], month_name))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM first_order_cohorts) r
)
SELECT report, place::INTEGER AS row_position, column_name, cells ->> column_name AS cell
FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM numbered)
