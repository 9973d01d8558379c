SELECT * FROM ({{stream_customer_usage}})
