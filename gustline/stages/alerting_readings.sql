-- uses: newest_readings
SELECT * FROM newest_readings WHERE wind_mph > 8 AND NOT isnan(wind_mph)
