SELECT 'destination_department_share' AS report, department AS label, country, percentage AS value
FROM ({{destination_department_share}})
UNION ALL
SELECT 'origin_department_share', * FROM ({{origin_department_share}})
UNION ALL
SELECT 'delivery_mode_share', dominant_mode, NULL, percentage FROM ({{delivery_mode_share}})
UNION ALL
SELECT 'mode_mix_share', mode_usage, NULL, percentage FROM ({{mode_mix_share}})
UNION ALL
SELECT
    'purchase_frequency',
    unnest(['total_orders', 'unique_customers', 'average_order_frequency']),
    NULL,
    unnest([total_orders, unique_customers, average_order_frequency])
FROM ({{purchase_frequency}})
