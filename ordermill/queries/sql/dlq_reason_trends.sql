-- uses: cleaned_addresses, conform_orders
WITH judged AS (
    SELECT 'addresses' AS dataset, strftime(created_on, '%Y-%m') AS created_month, reject_reasons FROM cleaned_addresses
    UNION ALL SELECT 'orders', strftime(created_on, '%Y-%m'), reject_reasons FROM conform_orders
), reasons AS (
    SELECT dataset, created_month, unnest(string_split(reject_reasons, ',')) AS reason, month_rows
    FROM (SELECT *, count(*) OVER (PARTITION BY dataset, created_month) AS month_rows FROM judged)
)
SELECT dataset, created_month, reason, count(*) AS rejected_rows, month_rows, count(*) / month_rows AS reject_rate
FROM reasons
WHERE reason <> ''
GROUP BY dataset, created_month, reason, month_rows
