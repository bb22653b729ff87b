-- Close move from the last close on or before each up/down action to five silver rows later.
WITH ratings AS (
    SELECT symbol, firm, from_grade, to_grade, action, CAST(date AS DATE) AS date
    FROM (
        SELECT
        coalesce(json_extract_string(_airbyte_data, '$.symbol'), '') AS symbol,
        coalesce(json_extract_string(_airbyte_data, '$.firm'), '') AS firm,
        coalesce(json_extract_string(_airbyte_data, '$.to_grade'), '') AS to_grade,
        coalesce(json_extract_string(_airbyte_data, '$.from_grade'), '') AS from_grade,
        coalesce(json_extract_string(_airbyte_data, '$.action'), '') AS action,
        coalesce(json_extract_string(_airbyte_data, '$.date'), '') AS date,
        _airbyte_extracted_at, _airbyte_raw_id
        FROM raw_upgrades_downgrades
    )
    WHERE CAST(date AS DATE) >= DATE '2023-01-01' AND CAST(date AS DATE) < DATE '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY symbol, firm, date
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
), ahead AS (
    SELECT symbol, date, close_price,
           lead(close_price, 5) OVER (PARTITION BY symbol ORDER BY date) AS later_close
    FROM prices
)
SELECT r.symbol, r.firm, r.date, r.action, a.date AS base_date, a.close_price AS base_close, a.later_close,
       CASE WHEN a.close_price = 0 THEN NULL ELSE a.later_close / a.close_price - 1 END AS reaction
FROM (SELECT * FROM ratings WHERE action IN ('up', 'down')) r
ASOF LEFT JOIN ahead a ON r.symbol = a.symbol AND r.date >= a.date
