-- Each incident as known now: rows received so far, newest version per id.
SELECT * FROM crime_incidents WHERE received_at <= now()::TIMESTAMP
QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
