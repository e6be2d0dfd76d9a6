-- Each incident's newest version after merging the whole feed.
SELECT * FROM crime_incidents
QUALIFY row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
