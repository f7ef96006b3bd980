-- uses: raise_wind_alerts
SELECT batch_id, station_id, recipient, subject, body, 250 AS reply_code FROM raise_wind_alerts
