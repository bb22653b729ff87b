-- Index of all banks weighted by market value: members traded on the day and on the market day before.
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
), worth AS (
    SELECT p.symbol, p.date, p.close_price * CAST(f.shares_issued AS DOUBLE) AS value
    FROM prices p JOIN fundamentals f ON f.symbol = p.symbol
    WHERE p.close_price > 0 AND f.shares_issued > 0
), days AS (
    SELECT date, lag(date) OVER (ORDER BY date) AS day_before FROM (SELECT DISTINCT date FROM worth)
), daily AS (
    SELECT d.date, d.day_before, count(b.symbol) AS members,
           CASE WHEN count(b.symbol) = 0 THEN 1.0 ELSE sum(CASE WHEN b.symbol IS NOT NULL THEN a.value END) / sum(b.value) END AS growth
    FROM days d JOIN worth a ON a.date = d.date LEFT JOIN worth b ON b.symbol = a.symbol AND b.date = d.day_before
    GROUP BY 1, 2
)
SELECT date, members, CASE WHEN day_before IS NOT NULL THEN growth - 1 END AS ret,
       100 * product(growth) OVER (ORDER BY date) AS level
FROM daily
