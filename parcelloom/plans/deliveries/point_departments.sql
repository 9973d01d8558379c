-- The commonest department of each point's recipients, against which catchment areas are measured.
SELECT delivery_point_code, mode(department) AS department
FROM ({{delivery_rows}})
GROUP BY delivery_point_code
