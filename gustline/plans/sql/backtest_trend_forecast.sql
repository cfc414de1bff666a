-- uses: points
SELECT origin.region, count(*) AS n_cases,
    avg(abs(target.temp - partner.temp
        - (origin.temp - partner.temp) * (target.dt - partner.dt) / (origin.dt - partner.dt)))
        AS trend_mae,
    avg(abs(target.temp - origin.temp)) AS persistence_mae
FROM points AS origin
ASOF JOIN points AS partner ON origin.region = partner.region AND origin.dt - 660 >= partner.dt
ASOF JOIN points AS target ON origin.region = target.region AND origin.dt + 900 <= target.dt
WHERE origin.dt - partner.dt <= 1800 AND target.dt - origin.dt <= 1800
GROUP BY origin.region
