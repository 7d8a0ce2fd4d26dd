SELECT
    side,
    count(*) AS movie_count,
    avg(potential) AS mean_potential,
    stddev_samp(potential) AS std_potential,
    min(potential) AS min_potential,
    max(potential) AS max_potential,
    if(max(potential) - min(potential) > 1e-12 AND min(avg_rating) < max(avg_rating), corr(potential, avg_rating), NULL)
        AS correlation,
    count(*) FILTER (scored_actors > 0) AS covered_count,
    100 * (movie_count - covered_count) / movie_count AS default_pct,
    default_pct > 90 AS collapsed
FROM cast_rating_potential
GROUP BY side
