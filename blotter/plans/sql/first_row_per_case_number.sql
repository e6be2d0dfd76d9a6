-- One raw row per exact case number: lowest id, then earliest version.
SELECT * FROM crime_incidents
QUALIFY row_number() OVER (PARTITION BY case_number ORDER BY id, strptime(updated_on, '%m/%d/%Y %I:%M:%S %p')) = 1
