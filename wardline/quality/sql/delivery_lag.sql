WITH first_deliveries AS (
    SELECT visit_id, make_timestamp(epoch_us(min(landed_at)))::DATE AS delivered
    FROM visit_raw GROUP BY ALL
),
lags AS (
    SELECT hospital_id, greatest(delivered - discharge_date, 0)::INT AS days
    FROM visits JOIN first_deliveries USING (visit_id)
    WHERE discharge_date IS NOT NULL
)
SELECT
    hospital_id, count(*) AS visits, avg(days) AS avg_lag_days, max(days) AS max_lag_days,
    count(*) FILTER (days > 30) AS late_visits
FROM lags
GROUP BY ALL
