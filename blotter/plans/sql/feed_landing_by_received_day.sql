-- The raw feed landed with its received day.
SELECT *, CAST(received_at AS DATE) AS received_date FROM crime_incidents
