-- The delivery rows of the event log.
SELECT * FROM ({{keyed_events}}) WHERE event_type = 'ParcelDelivered'
