-- One row per silver bar and broken price rule.
WITH prices AS (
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
SELECT symbol, date, rule FROM (
    SELECT symbol, date, 'low_above_high' AS rule FROM prices WHERE low_price > high_price
    UNION ALL SELECT symbol, date, 'open_outside_range' FROM prices WHERE open_price < low_price OR open_price > high_price
    UNION ALL SELECT symbol, date, 'close_outside_range' FROM prices WHERE close_price < low_price OR close_price > high_price
    UNION ALL SELECT symbol, date, 'zero_price' FROM prices
        WHERE open_price = 0 OR high_price = 0 OR low_price = 0 OR close_price = 0
    UNION ALL SELECT symbol, date, 'zero_volume' FROM prices WHERE volume = 0
    UNION ALL SELECT symbol, date, 'negative' FROM prices
        WHERE open_price < 0 OR high_price < 0 OR low_price < 0 OR close_price < 0 OR volume < 0
)
