-- The stations that have a position. Parquet statistics leave NaN out, so it needs its own test.
SELECT * FROM stations WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND NOT isnan(lat + lon)
