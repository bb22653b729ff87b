-- Each holding against shares times the latest silver close on or before its report date.
WITH holders AS (
    SELECT symbol, holder, shares, value, CAST(date AS DATE) AS date
    FROM (
        SELECT
        coalesce(json_extract_string(_airbyte_data, '$.symbol'), '') AS symbol,
        coalesce(json_extract_string(_airbyte_data, '$.holder'), '') AS holder,
        coalesce(CAST(trunc(TRY_CAST(json_extract_string(_airbyte_data, '$.shares') AS DECIMAL(38, 9))) AS BIGINT), 0)
            AS shares,
        CASE WHEN json_type(_airbyte_data, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
             THEN CAST(json_extract(_airbyte_data, '$.value') AS DOUBLE) ELSE 0.0 END AS value,
        coalesce(json_extract_string(_airbyte_data, '$.date'), '') AS date,
        _airbyte_extracted_at, _airbyte_raw_id
        FROM raw_holders
    )
    WHERE CAST(date AS DATE) >= DATE '2023-01-01' AND CAST(date AS DATE) < DATE '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY symbol, holder, date
                               ORDER BY _airbyte_extracted_at DESC, _airbyte_raw_id DESC) = 1
),
prices AS (
    SELECT symbol, CAST(date AS DATE) AS date, open_price, high_price, low_price, close_price, volume
    FROM (
        SELECT
        coalesce(json_extract_string(_airbyte_data, '$.symbol'), '') AS symbol,
        coalesce(json_extract_string(_airbyte_data, '$.date'), '') AS date,
        CASE WHEN json_type(_airbyte_data, '$.open') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
             THEN CAST(json_extract(_airbyte_data, '$.open') AS DOUBLE) ELSE 0.0 END AS open_price,
        CASE WHEN json_type(_airbyte_data, '$.high') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
             THEN CAST(json_extract(_airbyte_data, '$.high') AS DOUBLE) ELSE 0.0 END AS high_price,
        CASE WHEN json_type(_airbyte_data, '$.low') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
             THEN CAST(json_extract(_airbyte_data, '$.low') AS DOUBLE) ELSE 0.0 END AS low_price,
        CASE WHEN json_type(_airbyte_data, '$.close') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
             THEN CAST(json_extract(_airbyte_data, '$.close') AS DOUBLE) ELSE 0.0 END AS close_price,
        coalesce(CAST(trunc(TRY_CAST(json_extract_string(_airbyte_data, '$.volume') AS DECIMAL(38, 9))) AS BIGINT), 0)
            AS volume,
        _airbyte_extracted_at, _airbyte_raw_id
        FROM raw_price_data
    )
    WHERE CAST(date AS DATE) >= DATE '2023-01-01' AND CAST(date AS DATE) < DATE '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY symbol, date
                               ORDER BY _airbyte_extracted_at DESC, _airbyte_raw_id DESC) = 1
)
SELECT h.symbol, h.holder, h.date, p.date AS close_date, h.shares * p.close_price AS implied_value,
       CASE WHEN p.close_price IS NULL OR h.shares * p.close_price = 0 THEN NULL
            ELSE h.value / (h.shares * p.close_price) END AS ratio
FROM holders h ASOF LEFT JOIN prices p ON h.symbol = p.symbol AND h.date >= p.date
