SELECT announced.*, id_expedition, first_pickup AS date_premier_pec
FROM ({{latest_announcements}}) announced
JOIN ({{first_pickup_times}}) ON id_expedition = idfast
WHERE first_pickup > '2020-10-31' AND first_pickup <= '2024-10-31'
