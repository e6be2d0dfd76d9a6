-- Raw rows whose critical fields (id, case number, date, type, coordinates) are all present.
SELECT * FROM crime_incidents
WHERE id IS NOT NULL AND case_number IS NOT NULL AND date IS NOT NULL AND primary_type IS NOT NULL
  AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
