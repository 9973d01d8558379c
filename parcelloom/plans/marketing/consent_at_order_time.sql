SELECT orders.*, coalesce(state, 'unknown') AS consent, day AS consent_date
FROM ({{delivered_orders}}) orders
ASOF LEFT JOIN ({{consent_days}}) days
    ON days.email_key = orders.email_key AND order_time::DATE >= day
