-- Close-to-close return from the previous silver day of the same symbol.
WITH silver AS (
    WITH bronze AS (
        SELECT
            coalesce(json_extract_string(_airbyte_data, '$.symbol'), '') AS symbol,
            coalesce(json_extract_string(_airbyte_data, '$.date'), '') AS date_text,
            CASE WHEN json_type(_airbyte_data, '$.open') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 THEN CAST(json_extract(_airbyte_data, '$.open') AS DOUBLE) ELSE 0.0 END AS open_price,
            CASE WHEN json_type(_airbyte_data, '$.high') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 THEN CAST(json_extract(_airbyte_data, '$.high') AS DOUBLE) ELSE 0.0 END AS high_price,
            CASE WHEN json_type(_airbyte_data, '$.low') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 THEN CAST(json_extract(_airbyte_data, '$.low') AS DOUBLE) ELSE 0.0 END AS low_price,
            CASE WHEN json_type(_airbyte_data, '$.close') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 THEN CAST(json_extract(_airbyte_data, '$.close') AS DOUBLE) ELSE 0.0 END AS close_price,
            coalesce(CAST(trunc(TRY_CAST(json_extract_string(_airbyte_data, '$.volume') AS DECIMAL(38, 9))) AS BIGINT), 0)
                AS volume,
            _airbyte_extracted_at,
            _airbyte_raw_id
        FROM raw_price_data
    ),
    latest AS (
        SELECT * FROM bronze
        QUALIFY row_number() OVER (PARTITION BY symbol, date_text
                                   ORDER BY _airbyte_extracted_at DESC, _airbyte_raw_id DESC) = 1
    )
    SELECT symbol, CAST(date_text AS DATE) AS date, open_price, high_price, low_price, close_price, volume
    FROM latest
    WHERE CAST(date_text AS DATE) >= DATE '2023-01-01' AND CAST(date_text AS DATE) < DATE '2025-01-01'
),
prev AS (
    SELECT symbol, date, close_price,
           lag(date) OVER (PARTITION BY symbol ORDER BY date) AS prev_date,
           lag(close_price) OVER (PARTITION BY symbol ORDER BY date) AS prev_close
    FROM silver
)
SELECT symbol, date, prev_date,
       CASE WHEN prev_close = 0 OR prev_close IS NULL THEN NULL ELSE close_price / prev_close - 1 END AS ret
FROM prev
WHERE prev_date IS NOT NULL
