WITH measurements AS (
    SELECT region, unnest([
        {field_name: 'temp', value: temp, low: -90, high: 60},
        ('humidity', humidity, 0, 100),
        ('pressure', pressure, 850, 1100),
        ('uvi', uvi, 0, 25),
        ('visibility', visibility, 0, 100000),
        ('wind_deg', wind_deg, 0, 360),
        ('wind_speed', wind_speed, 0, 120),
        ('wind_gust', wind_gust, 0, 120)
    ], recursive := true)
    FROM weather_history
)
SELECT region, field_name, count(*) AS n_rows,
    count(*) FILTER (value IS NULL OR isnan(value)) AS n_missing,
    count(*) FILTER (NOT isnan(value) AND value NOT BETWEEN low AND high) AS n_out_of_range,
    count(*) FILTER (value BETWEEN low AND high) / count(*) AS good_share
FROM measurements GROUP BY ALL
