-- uses: readings
SELECT region, to_timestamp(dt) AS observed_at, temp, feels_like, humidity, wind_speed,
    description, icon, sent_at
FROM readings WHERE region IS NOT NULL AND dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY region ORDER BY dt DESC, received DESC) = 1
