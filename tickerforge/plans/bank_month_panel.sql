-- Per bank and month: prices, profile, market value, holdings of the last ended quarter, and analyst actions.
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
),
holders AS (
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
ratings AS (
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
), profiles AS (
    SELECT coalesce(json_extract_string(_airbyte_data, '$.symbol'), '') AS symbol,
           coalesce(json_extract_string(_airbyte_data, '$.sector'), '') AS sector,
           coalesce(json_extract_string(_airbyte_data, '$.country'), '') AS country
    FROM raw_basic_info
    QUALIFY row_number() OVER (PARTITION BY coalesce(json_extract_string(_airbyte_data, '$.symbol'), '')
                               ORDER BY _airbyte_extracted_at DESC, _airbyte_raw_id DESC) = 1
), months AS (
    SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS trading_days,
           arg_max(close_price, date) AS close_price, CAST(sum(volume) AS BIGINT) AS volume
    FROM prices GROUP BY 1, 2
), positions AS (
    SELECT m.symbol, m.month, h.holder, arg_max(h.shares, h.date) AS shares
    FROM months m JOIN holders h ON h.symbol = m.symbol
     AND h.date < date_trunc('quarter', m.month + INTERVAL 1 MONTH)
     AND h.date >= date_trunc('quarter', m.month + INTERVAL 1 MONTH) - INTERVAL 3 MONTH
    GROUP BY 1, 2, 3
), held AS (
    SELECT symbol, month, count(*) AS institutions, CAST(sum(shares) AS BIGINT) AS shares FROM positions GROUP BY 1, 2
)
SELECT m.symbol, m.month, i.sector, i.country, m.trading_days, m.close_price, m.volume,
       m.close_price * CAST(f.shares_issued AS DOUBLE) AS market_cap,
       coalesce(h.institutions, 0) AS institutions, coalesce(h.shares, 0) AS institutional_shares,
       CASE WHEN f.shares_issued <> 0 THEN coalesce(h.shares, 0) / CAST(f.shares_issued AS DOUBLE) END AS institutional_ratio,
       (SELECT count(*) FROM ratings r WHERE r.symbol = m.symbol AND r.action = 'up' AND date_trunc('month', r.date) = m.month) AS upgrades,
       (SELECT count(*) FROM ratings r WHERE r.symbol = m.symbol AND r.action = 'down' AND date_trunc('month', r.date) = m.month) AS downgrades
FROM months m LEFT JOIN profiles i ON i.symbol = m.symbol LEFT JOIN fundamentals f ON f.symbol = m.symbol
LEFT JOIN held h ON h.symbol = m.symbol AND h.month = m.month
