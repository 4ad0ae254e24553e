-- Spellings that differ from the commonest of their kind.
-- DuckDB has no NFKC, so this covers composed letters and no-break spaces only.
WITH spellings AS (
    SELECT 'region' AS column_name, region AS spelling, count(*) AS row_count FROM market_users GROUP BY ALL
    UNION ALL SELECT 'order_status', order_status, count(*) FROM market_orders GROUP BY ALL
    UNION ALL SELECT 'payment_type', payment_type, count(*) FROM order_payments GROUP BY ALL
)
SELECT column_name, spelling, first_value(spelling) OVER akin AS usual_spelling,
       row_count, first_value(row_count) OVER akin AS usual_row_count
FROM spellings
WHERE spelling IS NOT NULL
WINDOW akin AS (
    PARTITION BY column_name, trim(lower(nfc_normalize(replace(spelling, chr(160), ' '))), ' ')
    ORDER BY row_count DESC, spelling
)
QUALIFY spelling != usual_spelling
