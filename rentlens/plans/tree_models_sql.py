"""DuckDB SQL equivalent of the baseline metrics query in `tree_models`."""

BASELINE_ERROR_METRICS = """
    SELECT CASE grouping(borough) WHEN 1 THEN 'all' ELSE 'borough' END AS scope, coalesce(borough, 'all') AS name,
           count(*) AS n, 100 * avg(abs(e) / nullif(price, 0)) AS mape, avg(abs(e)) AS mae, avg(e * e) AS mse,
           sqrt(mse) AS rmse, round(1 - mse / nullif(var_pop(price), 0), 9) AS r2
    FROM (SELECT borough, price, price - avg(price) OVER (PARTITION BY borough, bedrooms) AS e
          FROM past_listings WHERE price < 10000)
    GROUP BY ROLLUP (borough)
"""
