-- Per firm and year: actions, banks covered, upgrades and downgrades.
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
)
SELECT firm, CAST(year(date) AS INTEGER) AS year, count(*) AS actions, count(DISTINCT symbol) AS banks,
       count(*) FILTER (WHERE action = 'up') AS upgrades, count(*) FILTER (WHERE action = 'down') AS downgrades
FROM ratings
GROUP BY 1, 2
