-- The rows that show a parcel being shipped or delivered in the 36 months before the run date.
SELECT *
FROM ({{keyed_events}})
WHERE (status = 'Shipped' AND creation_date >= '2021-10-31')
   OR (event_type = 'ParcelDelivered' AND event_date >= '2021-10-31')
