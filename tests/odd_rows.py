"""A small synthetic catalogue with a high rate of edge cases and data quality issues."""

import math
import random
from datetime import date, timedelta

from tests.helpers import utc_timestamp

FALLBACK_ID = 0
# A valid film that accounts for a third of the rows in every child table, creating key skew.
HOT_KEY_ID = 1
# A film with nearly the same cast as the hot-key film.
SEQUEL_ID = 1001

_SPELLINGS = [
    "Zoé Ash",
    "Zoé Ash",
    "ZOÉ  ASH",
    " zoé ash ",
    "Zoe Ash",
    "\U0001f3ac",
    "Ａ",
    " ",
    "NA",
    'a,"b"\n\\',
]


def generate_edge_case_tables(
    seed: int = 7, n_films: int = 90
) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def maybe_corrupt(value, *edge_values):
        return rng.choice([None, *edge_values]) if rng.random() < 0.15 else value

    def random_text(*choices):
        return maybe_corrupt(rng.choice(choices), "")

    def random_film_id():
        return maybe_corrupt(
            HOT_KEY_ID if rng.random() < 0.33 else rng.randrange(2, n_films + 5),
            FALLBACK_ID,
            -3,
        )

    def random_person():
        return (
            random_text(*_SPELLINGS)
            if rng.random() < 0.2
            else random_text(f"Person {int(rng.expovariate(0.1))}")
        )

    def random_attributes():
        year = maybe_corrupt(rng.choice([1899, 1900, 1909, 1950, *range(2016, 2027)]))
        minute = maybe_corrupt(rng.randrange(85, 95), 0, 1, 5000)
        rating = maybe_corrupt(rng.choice([0.5, 2.75, 3.86, 5.0]), math.nan)
        return (
            random_text(*_SPELLINGS),
            year,
            random_text("0042"),
            random_text("x" * 70_000, "Short", " "),
            minute,
            rating,
        )

    def generate_rows(n, *column_generators):
        base_rows = [
            (random_film_id(), *[generate() for generate in column_generators])
            for _ in range(n)
        ]
        return base_rows + rng.choices(base_rows, k=n // 8)

    def random_country():
        return random_text("Norland", "norland", "Südmark", "Estra")

    def random_date():
        return maybe_corrupt(
            date(2020, 1, 1) + timedelta(rng.choice([0, 1, 7, 8, 15, 105, 196, 700])),
            date(1874, 12, 31),
        )

    def random_release_type():
        return random_text(
            "Theatrical",
            "Theatrical",
            "Theatrical",
            "Digital",
            "Digital",
            "digital",
            "Disc",
            "Festival",
        )

    movies = [
        (film_id, *random_attributes())
        for film_id in [*range(2, n_films), 5, 6, *[FALLBACK_ID] * 40]
    ]
    movies += [
        movies[10],
        (HOT_KEY_ID, "Epic", 2020, "", "Long", 90, 4.0),
        (None, "Nameless", 2020, "", "", 91, 4.0),
    ]
    movies.append((SEQUEL_ID, "Epic II", 2022, "", "Longer", 95, 3.0))

    updates = []
    payloads = [random_attributes() for _ in range(4)]
    for update_id in range(240):
        updated_film_id = (
            FALLBACK_ID if update_id % 3 == 0 else rng.choice([*range(2, 30), 900, 901])
        )
        changed_at = utc_timestamp("2024-03-31 22:00") + timedelta(
            minutes=rng.choice([0, 1440]) + 15 * rng.randrange(24)
        )
        received_at = changed_at + rng.choice(
            [
                timedelta(0),
                timedelta(hours=1),
                timedelta(minutes=61),
                timedelta(days=40),
            ]
        )
        payload = (
            movies[updated_film_id - 2][1:]
            if 20 <= updated_film_id < 30
            else rng.choice(payloads)
        )
        updates.append(
            (
                update_id,
                updated_film_id,
                changed_at,
                received_at,
                rng.random() < 0.2,
                *payload,
            )
        )
    updates += rng.choices(updates, k=30)
    rng.shuffle(updates)

    actors = generate_rows(1100, random_person)
    themes = [
        "grief",
        "feuds",
        "pranks",
        "Café, noir",
        "heists",
        "Grief",
        "café,  noir",
        "unlisted",
    ]
    return {
        "movies": movies,
        "actors": actors
        + [
            (SEQUEL_ID, name) for film_id, name in actors[400:] if film_id == HOT_KEY_ID
        ],
        "crew": generate_rows(
            500,
            lambda: random_text("Director", "Director", "director", "Editor"),
            random_person,
        ),
        "countries": generate_rows(200, random_country),
        "genres": generate_rows(
            200, lambda: random_text("Drama", "drama", "Comedy", "Horror")
        ),
        "languages": generate_rows(
            200,
            lambda: random_text("Primary", "Intertitles"),
            lambda: random_text("Norlish", "Éstran", "Zed"),
        ),
        "releases": generate_rows(
            700,
            random_country,
            random_date,
            random_release_type,
            lambda: random_text("", "", "06", "12", "R"),
        ),
        "studios": generate_rows(
            200,
            lambda: random_text(
                "Acme", "Acme", "Acme ", "Bijou", f"Studio {rng.randrange(30)}"
            ),
        ),
        "themes": generate_rows(500, lambda: random_text(*themes)),
        "theme_groups": list(
            zip(themes, ["Drama", "Drama", "Comedy", "Crime", "Crime"])
        ),
        "movie_updates": updates,
    }
