SELECT 'parcel_events' AS table_name, count(*) AS row_count FROM parcel_events
UNION ALL SELECT 'announcements', count(*) FROM announcements
UNION ALL SELECT 'tracking_events', count(*) FROM tracking_events
UNION ALL SELECT 'parcels', count(*) FROM parcels
UNION ALL SELECT 'billing', count(*) FROM billing
UNION ALL SELECT 'shipments', count(*) FROM shipments
UNION ALL SELECT 'web_users', count(*) FROM web_users
UNION ALL SELECT 'addresses', count(*) FROM addresses
UNION ALL SELECT 'accounts', count(*) FROM accounts
UNION ALL SELECT 'optin_lines', count(*) FROM optin_lines
UNION ALL SELECT 'optout_lines', count(*) FROM optout_lines
UNION ALL SELECT 'pickup_locations', count(*) FROM pickup_locations
