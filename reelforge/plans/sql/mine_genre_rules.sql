WITH rules AS (
    SELECT
        x.genre_set AS antecedents,
        y.genre_set AS consequents,
        whole.support,
        whole.support / x.support AS confidence,
        whole.support / x.support / y.support AS lift
    FROM frequent_genre_sets AS x
    JOIN frequent_genre_sets AS y ON x.genre_set <> y.genre_set
    JOIN frequent_genre_sets AS whole
        ON string_split(whole.genre_set, '|') = list_sort(string_split(x.genre_set || '|' || y.genre_set, '|'))
    WHERE 5 * whole.movie_count >= x.movie_count
)
SELECT row_number() OVER (ORDER BY round(lift, 9) DESC, antecedents, consequents)::INT AS rule_rank, *
FROM rules
QUALIFY rule_rank <= 50
