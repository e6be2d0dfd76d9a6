-- Every distinct feed row once, after the whole feed has streamed through.
SELECT DISTINCT * FROM crime_incidents
