-- Nulls, distinct values and extremes of every source column.
WITH cells AS (
    SELECT 'market_users' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM market_users) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'market_orders', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM market_orders) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_items', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_items) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_payments', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_payments) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_reviews', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_reviews) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT 'market_users' AS table_name, column_name, column_type FROM (DESCRIBE market_users)
    UNION ALL SELECT 'market_orders', column_name, column_type FROM (DESCRIBE market_orders)
    UNION ALL SELECT 'order_items', column_name, column_type FROM (DESCRIBE order_items)
    UNION ALL SELECT 'order_payments', column_name, column_type FROM (DESCRIBE order_payments)
    UNION ALL SELECT 'order_reviews', column_name, column_type FROM (DESCRIBE order_reviews)
), typed AS (
    SELECT table_name, column_name, cell, cells.table_name IS NOT NULL AS is_row,
           if(column_type IN ('TIMESTAMP', 'VARCHAR'), NULL, cell)::DECIMAL(22, 2) AS number,
           if(column_type = 'TIMESTAMP', cell, NULL)::TIMESTAMP AS moment,
           if(column_type = 'VARCHAR', length(cell), NULL)::INTEGER AS characters
    FROM declared LEFT JOIN cells USING (table_name, column_name)
)
SELECT table_name, column_name, count(*) FILTER (is_row) AS total_rows, total_rows - count(cell) AS null_rows,
       count(DISTINCT cell) AS distinct_values, min(number) AS min_number, max(number) AS max_number,
       min(moment) AS min_ts, max(moment) AS max_ts, max(characters) AS max_length
FROM typed
GROUP BY table_name, column_name
