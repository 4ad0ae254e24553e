-- Every export line but headers and blanks, typed where it is sound.
WITH records AS (
    SELECT line_id,
           regexp_full_match(raw_line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*)){3}') AS well_formed,
           [nullif(if(field ^@ '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM order_export_lines
    WHERE raw_line NOT IN ('', 'order_id,buyer_id,order_status,order_purchase_ts')
), typed AS (
    SELECT *,
           [if(regexp_full_match(id, '-?[0-9]+'), try_cast(id AS BIGINT), NULL) FOR id IN fields[1:2]] AS ids,
           try_strptime(fields[4], '%Y-%m-%d %H:%M:%S') AS moment,
           CASE WHEN NOT well_formed THEN 'bad_shape'
                WHEN ids[1] IS NULL OR (ids[2] IS NULL AND fields[2] IS NOT NULL) THEN 'bad_id'
                WHEN fields[4] IS DISTINCT FROM moment::VARCHAR THEN 'bad_time'
                ELSE 'ok'
           END AS verdict
    FROM records
)
SELECT line_id,
       if(verdict = 'ok', ids[1], NULL) AS order_id,
       if(verdict = 'ok', ids[2], NULL) AS buyer_id,
       if(verdict = 'ok', fields[3], NULL) AS order_status,
       if(verdict = 'ok', moment, NULL) AS order_purchase_ts,
       verdict
FROM typed
