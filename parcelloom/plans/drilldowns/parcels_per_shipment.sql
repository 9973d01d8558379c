SELECT
    count(DISTINCT numero_colis) AS parcel_count,
    count(DISTINCT shipping_id) AS shipment_count,
    (2000 * parcel_count + shipment_count) // nullif(2 * shipment_count, 0) / 1000
        AS parcels_per_shipment
FROM ({{delivery_rows}})
