SELECT shipping_id,
       if(count(DISTINCT d.delivery_mode) = 1, min(d.delivery_mode), 'Mixed') AS delivery_mode
FROM ({{point_delivery_rows}}) d
GROUP BY shipping_id
