"""A small synthetic dataset covering dirty data and skew. All names, titles and malformed strings are fictional."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta

WORDS = [
    "harbor",
    "harbour",
    "night",
    "knight",
    "ferry",
    "zörn",
    "of",
    "the",
    "glass",
    "лист",
    "カメ",
    "up",
]
GENRES = [
    "Drama",
    "Comedy",
    "Action",
    "Adventure",
    "Sci-Fi",
    "Musical",
    "year",
    "(no genres listed)",
]
PROVIDER_GENRES = ["Drama", "Music", "Science Fiction", "Action & Adventure", "comedy"]
ACTORS = [
    f"{first} {last}"
    for first in ("Ana", "Bo", "Čed", "ana", "Eli")
    for last in ("Moor", "Vik", "Osk", "Lind")
]
EDGE_CASE_TITLES = [
    None,
    None,
    "",
    " \t",
    "(1999)",
    "Alpha (Beta) (1999) cut (2004)",
    "Span (2007-2011)",
    "Year (０１２３) 2071",
    ' "Quoted", The\t(1920) ',
    "Two\nLines (2025)",
    "Back\\slash 100% a_b (1919)",
    "Café 🎬 (2026)",
    "Cafe\N{COMBINING ACUTE ACCENT} (2001)",
    "#1 (0000)",
    "X",
    "long night " * 30 + "(1984)",
]
EDGE_CASE_LISTS = [None, "", "nan", "NaN", "|", " nan ", "\tDrama | Drama||"]
EDGE_CASE_QUERIES = [
    "",
    "  ",
    "x",
    "e",
    "%",
    "a_b",
    "(1999)",
    "café",
    "🎬",
    "Two\nLines",
    "long night " * 29,
    "unheard of zzz",
    "^the",
    "ferry|glass",
    "(night",
    "[a",
    "*up",
    "kn?ight",
    r"\(19\d\d\)$",
    ".",
    "(of|up) (the|ferry)",
    "ЛИСТ$",
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "{}",
    "[]",
    "null",
    '[{"runtime": 5}]',
    "<html>gone</html>",
    '{"runtime": 90, "genres": [{"name": "Drama"}], "credits": {"ca',
    '{"runtime": 90} trailing',
    '{"runtime": null, "genres": null, "credits": null}',
    '{"runtime": "120", "genres": [{"name": "Drama"}, {}, null, {"name": null}]}',
    '{"runtime": 88.5, "credits": {"runtime": 3, "cast": [7, {"name": "Ana Moor"}]}}',
    '{"credits": {"runtime": 3}, "Runtime": 4, "genres": "Drama", "release_date": "19x9"}',
    '{"runtime": true, "credits": [], "genres": [{"name": "Dr\\u0061ma"}]}',
    '{"runtime": 1e2, "release_date": "1999"}',
    "{'runtime': 90}",
]
MOVIE_LINES = [
    "movieId,title,genres",
    "1,Plain (1999),Drama",
    '2,"A ""B"", The (1999)",Drama|Comedy',
    "",
    " ",
    '"3","",""',
    "4,Comma, The,Drama",
    '5,"Unclosed,Drama',
    '6,"Closed" early,Drama',
    '7,Inner "quote",',
    "movieId,title,genres",
    ",No id,Drama",
    "-8,Signed,Drama",
    "9223372036854775808,Too large,",
    "9223372036854775807,Largest,",
    "9,Short",
    "010, padded , Drama ",
    "1,Plain (1999),Drama",
    '11,"""",x',
    '12,"a"",b",c',
    "13,Trailing,comma,",
    "１４,Wide digits,",
]
RATING_LINES = [
    "userId,movieId,rating,timestamp",
    "1,2,3.5,4",
    "1,2,,4",
    '"1","2","5","4"',
    '1,2,"",4',
    "",
    "1,2,0.5,4",
    "1,2,0.4,4",
    "1,2,5.01,4",
    "1,2,NaN,4",
    "1,2,3,5,4",
    '1,2,"3,5",4',
    "1,2, 3,4",
    ",2,3,4",
    "1,2,3,2020-01-01",
    "1,2",
    "1,2,.5,4",
    "1,2,4e0,4",
    "userId,movieId,rating,timestamp",
    '1,2,3,"4',
    "1,2,03.50,4",
    "1,2,3.5,4",
]
UPLOAD_LINES = [
    "title,year,runtime,genres,cast",
    '"Ferry, The",1999,101,Drama|Comedy,Ana Moor| Bo Vik||Ana Moor',
    "",
    ",2001,2h 10m,,nan",
    "Zero,2001,0,Drama,",
    "Soon,TBA,90,Drama,Bo Vik",
    "Short,1999",
    '"Ferry, The",1999,101,Drama|Comedy,Ana Moor| Bo Vik||Ana Moor',
]


def at(minutes: int) -> datetime:
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def to_delivery_rows(lines: list[str]) -> list[tuple]:
    """Convert the lines of one file to delivery table rows."""
    return [
        (100 + line_number, "delivery.csv", line_number, line)
        for line_number, line in enumerate(lines, start=1)
    ]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every table, with one hot key each for title, actor, user, movie and query."""
    rng = random.Random(seed)

    def random_title() -> str:
        return " ".join(rng.choices(WORDS, k=rng.randint(1, 3))).title()

    def random_pipe_list(pool: list[str], max_items: int) -> str | None:
        return (
            rng.choice(EDGE_CASE_LISTS)
            if rng.random() < 0.2
            else "|".join(rng.choices(pool, k=rng.randint(1, max_items)))
        )

    def random_cast() -> str | None:
        stars = rng.choice(
            [
                [],
                [],
                [],
                ["Busy Star"],
                ["Busy Star", "Co Star"],
                ["Busy_Star", "Busy Star"],
            ]
        )
        supporting_cast = random_pipe_list(
            [*ACTORS, *(f"Extra {rng.randrange(400)}" for _ in range(30))], 4
        )
        return "|".join([*stars, supporting_cast or ""]) if stars else supporting_cast

    title_years = [
        (
            ("Night Ferry", 1999)
            if rng.random() < 0.3
            else (random_title(), rng.randint(1995, 2003))
        )
        for _ in range(170)
    ]
    titles = [f"{text} ({year})" for text, year in title_years] + EDGE_CASE_TITLES
    movie_ids = rng.sample(
        [*range(-5, 400), *range(2**40, 2**40 + 50)], len(titles) + 4
    )
    movies = [
        (movie_id, title, random_pipe_list(GENRES, 4))
        for movie_id, title in zip(movie_ids, titles, strict=False)
    ]
    enriched = [
        (
            *movie,
            rng.choice([None, 0.0, 88.0, 101.5, 120.0, 900.0]),
            random_cast(),
            random_pipe_list(PROVIDER_GENRES, 2),
        )
        for movie in [*movies, (movie_ids[-1], "Gone (2000)", "Drama")]
        if rng.random() < 0.8
    ]

    def generate_ratings(count: int) -> list[tuple]:
        rating_values = [None, *(half_stars / 2 for half_stars in range(1, 11))]
        user_ids = [2**35] * 70 + list(range(150))
        rated_ids = (
            movie_ids[-3:] * 40 + movie_ids[:2] * 60 + movie_ids[:150] + movie_ids[165:]
        )
        rows = [
            (
                rng.choice(user_ids),
                rng.choice(rated_ids),
                rng.choice(rating_values),
                rng.randrange(10**9),
            )
            for _ in range(count)
        ]
        return rows + rows[:20] + [(1, 777_777, None, 0)]

    queries = EDGE_CASE_QUERIES + ["night ferry"] * 15
    queries += [
        rng.choice([random_title(), random_title()[1:], random_title() + "x", title])
        for title in titles[:50]
    ]
    searches = [
        (rng.choice([text, f" {text.upper()}\t"]), year)
        for text, year in title_years[::2]
    ]
    searches += [(query, None) for query in [*queries, "X", "Span (2007-2011)"]]
    hits = []
    for search_id, (query, year) in enumerate(searches):
        fetched_at = at(rng.randrange(3))
        for rank in rng.sample(range(1, 21), rng.choice([1, 3, 12])):
            release_date = rng.choice(
                [
                    None,
                    "",
                    "199",
                    *(f"{hit_year}-05-05" for hit_year in range(1997, 2003)),
                ]
            )
            title = rng.choice([None, query, query, query.lower(), random_title()])
            hit = rng.randrange(70), title, release_date, *rng.choice([(), (7.5, 12)])
            hits.append((search_id, rank, query, year, fetched_at, *hit))

    def random_payload() -> str:
        credits = {
            "cast": [
                {"name": rng.choice([None, "Busy Star", *ACTORS])}
                for _ in range(rng.randrange(8))
            ]
        }
        genres = [
            {"id": 1, "name": genre}
            for genre in rng.sample(PROVIDER_GENRES, rng.randrange(3))
        ]
        film = {"runtime": rng.randrange(200), "release_date": "1998-01-01"}
        return json.dumps(film | {"genres": genres, "credits": credits})

    details = [
        (fetch_id, fetch_id, at(9), payload)
        for fetch_id, payload in enumerate(EDGE_CASE_PAYLOADS)
    ]
    details += [
        (100 + i, rng.randrange(60), at(rng.randrange(3)), random_payload())
        for i in range(120)
    ]

    def build_search_request(
        request_id: int, query: str, search_type: str | None
    ) -> tuple:
        selected_ids = rng.choice(
            [()] * 8
            + [(rng.choice(movie_ids),), (movie_ids[-2], 3), (None, rng.randrange(70))]
        )
        return (
            request_id,
            at(request_id),
            query,
            search_type,
            rng.choice([None, None, 1999, 2003]),
            *selected_ids,
        )

    search_inputs = [(query, rng.choice(["movie", None])) for query in queries]
    search_inputs += [
        (query, "actor")
        for query in ["busy star", " ANA ", "r|", "nan", "čed v", "nobody", " "]
    ]
    search_inputs += [("night", "Movie"), ("night", "")]

    def randomly_nullify(value):
        return None if rng.random() < 0.15 else value

    scoring_requests = [
        (
            request_id,
            at(request_id),
            randomly_nullify(random_title()),
            randomly_nullify(rng.randint(1990, 2030)),
            randomly_nullify(rng.choice([0, 90, 130])),
            randomly_nullify(
                rng.choices([None, " Drama", *GENRES], k=rng.randrange(4))
            ),
            randomly_nullify(
                rng.choices(
                    [None, "busy star", "Busy Star", "Busy_Star", *ACTORS],
                    k=rng.randrange(6),
                )
            ),
            rng.choice([None, None, 0, 20]),
            rng.choice([None, None, 2.0, 8.0]),
        )
        for request_id in range(60)
    ]
    chunks = [
        (movie_id, *rng.choice([(None, 0), (4.0, 1), (2.0, 3), (3.5, 0)]))
        for movie_id in rng.choices(movie_ids[:30], k=70)
    ]
    return {
        "movies": movies,
        "enriched_movies": enriched + enriched[:9],
        "ratings": generate_ratings(3000),
        "holdout_ratings": generate_ratings(700),
        "rating_chunks": chunks,
        "provider_hits": hits + hits[::9],
        "provider_details": details,
        "search_requests": [
            build_search_request(request_id, *args)
            for request_id, args in enumerate(search_inputs)
        ],
        "scoring_requests": scoring_requests + scoring_requests[:5],
        "movie_lines": to_delivery_rows(MOVIE_LINES),
        "rating_lines": to_delivery_rows(RATING_LINES),
        "upload_lines": to_delivery_rows(UPLOAD_LINES),
    }
