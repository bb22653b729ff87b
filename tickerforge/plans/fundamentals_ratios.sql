-- Per fundamentals row: leverage, capital spending and market value at the latest close.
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
),
fundamentals AS (
    SELECT symbol, assets, debt, invested_capital, shares_issued
    FROM (
        SELECT
        coalesce(json_extract_string(_airbyte_data, '$.symbol'), '') AS symbol,
        CASE WHEN json_type(_airbyte_data, '$.assets') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
             THEN CAST(json_extract(_airbyte_data, '$.assets') AS DOUBLE) ELSE 0.0 END AS assets,
        CASE WHEN json_type(_airbyte_data, '$.debt') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
             THEN CAST(json_extract(_airbyte_data, '$.debt') AS DOUBLE) ELSE 0.0 END AS debt,
        CASE WHEN json_type(_airbyte_data, '$.invested_capital') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
             THEN CAST(json_extract(_airbyte_data, '$.invested_capital') AS DOUBLE) ELSE 0.0 END AS invested_capital,
        coalesce(CAST(trunc(TRY_CAST(json_extract_string(_airbyte_data, '$.shares_issued') AS DECIMAL(38, 9))) AS BIGINT), 0)
            AS shares_issued,
        _airbyte_extracted_at, _airbyte_raw_id
        FROM raw_fundamentals
    )
    QUALIFY row_number() OVER (PARTITION BY symbol
                               ORDER BY _airbyte_extracted_at DESC, _airbyte_raw_id DESC) = 1
), latest AS (
    SELECT symbol, arg_max(close_price, date) AS latest_close FROM prices GROUP BY 1
)
SELECT f.symbol,
       CASE WHEN f.assets = 0 THEN NULL ELSE f.debt / f.assets END AS debt_to_assets,
       CASE WHEN f.assets = 0 THEN NULL ELSE f.invested_capital / f.assets END AS capex_to_assets,
       l.latest_close, l.latest_close * CAST(f.shares_issued AS DOUBLE) AS market_cap
FROM fundamentals f LEFT JOIN latest l ON f.symbol = l.symbol
