WITH points AS (
    SELECT side, potential AS x, filled_year AS z, p.avg_rating AS y
    FROM cast_rating_potential AS p
    JOIN model_cases USING (side, movie_id)
), moments AS (
    SELECT
        avg(x) AS mx, avg(z) AS mz, avg(y) AS my, if(var_pop(x) > 1e-24, var_pop(x), NULL) AS xx, var_pop(z) AS zz,
        covar_pop(x, z) AS xz, covar_pop(x, y) AS xy, covar_pop(z, y) AS zy,
        if(xx * zz - xz * xz > 1e-12 * xx * zz, xx * zz - xz * xz, NULL) AS det
    FROM points
    WHERE side = 'train'
), fits AS (
    SELECT 'cast' AS model, xy / xx AS cast_coef, NULL::DOUBLE AS year_coef, my - cast_coef * mx AS intercept
    FROM moments
    UNION ALL
    SELECT 'cast_year', (xy * zz - zy * xz) / det AS a, (zy * xx - xy * xz) / det AS b, my - a * mx - b * mz
    FROM moments
)
SELECT
    model, intercept, cast_coef, year_coef,
    avg(pow(intercept + cast_coef * x + coalesce(year_coef, 0) * z - y, 2)) AS mse,
    var_pop(y) AS target_variance,
    1 - mse / nullif(target_variance, 0) AS r2
FROM fits
LEFT JOIN points ON side = 'test'
GROUP BY model, intercept, cast_coef, year_coef
