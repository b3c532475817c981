"""Test datasets. All titles, people and malformed lines are synthetic."""

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

NEW_YEAR_2020 = 1_577_836_800
MAX_ID = 2**63 - 1

# Raw input small enough to verify by hand. Movie 4 is unrated, 5 repeats a genre and 6 has none.
# Ages straddle every age band boundary; user 9's occupation, user 404 and movie 77 are unknown.
SAMPLE_RAW_FILES = {
    "movies.txt": [
        "1,Harbor Lights (1990),Drama|Crime",
        "2,Paper Kites (2001),Comedy",
        "3,Quiet Engine (2010),Drama|Sci-Fi",
        "4,Never Shown (2015),Horror",
        "5,Echo Room (1999),Comedy|Comedy",
        "6,No Label (2005),",
    ],
    "users.txt": [
        "1,F,17,1,00001",
        "2,M,18,2,00002",
        "3,F,24,1,00003",
        "4,M,25,2,00004",
        "5,F,34,1,00005",
        "6,M,35,2,00006",
        "7,F,44,1,00007",
        "8,M,45,2,00008",
        "9,F,54,99,00009",
        "10,X,55,1,00010",
    ],
    "occupation.txt": ["1,Baker", "2,Pilot", "3,Florist"],
    "ratings_1.txt": [
        "1,1,4.0,1577836799",
        "2,1,3.0,1577836800",
        "3,1,5.0,1577836800",
        "4,1,4.0,1577836800",
        "5,2,3.5,1577836800",
        "6,2,4.5,1577836800",
        "7,2,4.0,1577836800",
        "1,3,4.0,1577836800",
        "3,3,4.5,1577836800",
    ],
    "ratings_2.txt": [
        "4,1,4.0,1577836800",
        "8,2,3.0,1609459200",
        "10,2,5.0,1609459200",
        "5,3,4.0,1609459200",
        "9,3,4.0,1609459200",
        "404,5,2.0,1609459200",
        "2,6,1.0,1609459200",
        "6,77,0.5,1577836799",
    ],
}

EDGE_CASE_RATINGS = [None, math.nan, math.inf, -math.inf, -1.0, 0.0, 3.25, 8.0]
EDGE_CASE_TIMESTAMPS = [None, 0, -1, NEW_YEAR_2020 * 1000, MAX_ID, -MAX_ID - 1]
CALENDAR_BOUNDARY_TIMESTAMPS = [
    -62_135_596_801,
    -62_135_596_800,
    253_402_300_799,
    253_402_300_800,
]
TITLES = [
    None,
    "",
    "Tide (1994)",
    "Tide (1994)  ",
    "Đêm (2003)",
    "(1987) Again",
    'A, "B" (20x1)',
]
GENRES = [
    None,
    "",
    "Farce",
    "Farce|Farce",
    "farce| Farce",
    "Heist|",
    "Heist|Épopée|Farce",
    "🎬|ｚ",
]
GENDERS = ["F", "F", "F", "M", "M", "M", None, "", " F", "m", "Unknown"]
AGES = [None, -1, 17, 18, 24, 25, 30, 30, 30, 34, 35, 44, 45, 54, 55, 1987]
ZIP_CODES = [
    None,
    "",
    "00501",
    " 00544 ",
    "12345-6789",
    "1234",
    "123456",
    "AB1 2CD",
    "１２３４５",
]
OCCUPATIONS = [
    (1, "Baker"),
    (2, "Pilot"),
    (3, "Baker"),
    (4, None),
    (5, "Unknown"),
    (2, "pilot"),
]
EDGE_CASE_FIELDS = [
    "",
    " 007\t",
    "+3",
    "7.0",
    ".5",
    "4.",
    "45e-1",
    "4f",
    "nan",
    "1e999",
    "\f3",
    "٣",
    "-",
]
EDGE_CASE_LINES = [
    "",
    " \t",
    "id,name",
    "1;2;3;4",
    ",,,",
    "9" * 25 + ",1,1,1",
    "1,F,2147483648,1,0",
]


def write_raw_files(
    folder: Path,
    files: Mapping[str, Sequence[str]] = SAMPLE_RAW_FILES,
    line_end: str = "\r\n",
) -> str:
    """Write text files without a trailing newline and return the folder path."""
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_bytes(line_end.join(lines).encode())
    return str(folder)


def generate_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate small tables with frequent data quality issues, skewed to one user and one movie."""
    rng = random.Random(seed)
    user_ids = [None, -MAX_ID - 1, MAX_ID, *range(-1, 38)]
    movie_ids = [None, -MAX_ID - 1, MAX_ID, *range(-1, 28)]

    def generate_rating() -> tuple:
        user_id, movie_id = (
            1 if rng.random() < 1 / 3 else rng.choice(ids)
            for ids in (user_ids, movie_ids)
        )
        rating = (
            rng.choice(EDGE_CASE_RATINGS)
            if rng.random() < 0.1
            else rng.randint(5, 10) / 2
        )
        day_offset = rng.choice(
            [-400, -29, -28, -1, 0, 0, 0, 6, 7, 335, 366, 1100, 1500]
        )
        ts = (
            NEW_YEAR_2020
            + day_offset * 86_400
            + rng.choice([0, 0, 1800, 3600, 3601, 86_399])
        )
        return (
            user_id,
            movie_id,
            rating,
            rng.choice(EDGE_CASE_TIMESTAMPS + CALENDAR_BOUNDARY_TIMESTAMPS + [ts] * 70),
        )

    def generate_movies() -> list[tuple]:
        return [
            (key, *map(rng.choice, (TITLES, GENRES))) for key in sample_keys(movie_ids)
        ]

    def generate_users() -> list[tuple]:
        choices = (GENDERS, AGES, [None, *range(1, 8)], ZIP_CODES)
        return [(key, *map(rng.choice, choices)) for key in sample_keys(user_ids)]

    def sample_keys(ids: list) -> list:
        return [1, *rng.choices(ids, k=2 * len(ids)), 1]

    def index_and_shuffle(rows: Iterable[tuple]) -> list[tuple]:
        indexed_rows = [(3 * position, *row) for position, row in enumerate(rows)]
        return rng.sample(indexed_rows, len(indexed_rows))

    def to_raw_lines(rows: Iterable[tuple]) -> list[tuple[str]]:
        def format_field(value: object) -> str:
            return (
                rng.choice(EDGE_CASE_FIELDS)
                if value is None or rng.random() < 0.04
                else str(value)
            )

        return [(",".join(map(format_field, row)),) for row in rows] + [
            (line,) for line in EDGE_CASE_LINES
        ]

    ratings = [generate_rating() for _ in range(900)]
    ratings += rng.choices(ratings, k=60) + [(2, 3, 4.0, NEW_YEAR_2020)] * 40
    incoming_ratings = (
        [generate_rating() for _ in range(300)] + ratings[-80:] + [(3, 3, 1.0, 5)] * 3
    )
    stored_movies = generate_movies()
    stored_users = generate_users()
    return {
        "ratings": [
            (*row, rng.randint(1, 2)) for row in rng.sample(ratings, len(ratings))
        ],
        "movies": index_and_shuffle(stored_movies),
        "users": index_and_shuffle(stored_users),
        "occupations": index_and_shuffle([*OCCUPATIONS, (None, "Idler")]),
        "rating_lines": index_and_shuffle(
            (rng.randint(1, 2), *line) for line in to_raw_lines(incoming_ratings)
        ),
        "movie_lines": index_and_shuffle(
            to_raw_lines(generate_movies() + stored_movies[-12:])
        ),
        "user_lines": index_and_shuffle(
            to_raw_lines(generate_users() + stored_users[-20:])
        ),
        "occupation_lines": index_and_shuffle(
            to_raw_lines([*OCCUPATIONS, (6, "Cook, head")])
        ),
        # Versions start at rating timestamps, and the hot user has a long history.
        "user_versions": index_and_shuffle(
            (user_id, ts, *rng.choice(stored_users)[1:])
            for user_id, _, _, ts in ratings[:300]
        ),
    }


def generate_clustered_ratings(
    num_users: int = 120, num_movies: int = 40, seed: int = 1
) -> list[tuple]:
    """Generate ``(user_id, movie_id, rating, ts)`` rows whose two IDs are both even or both odd."""
    rng = random.Random(seed)
    return [
        (user_id, movie_id, rng.randint(4, 9) / 2, NEW_YEAR_2020 + rng.randrange(10**8))
        for user_id in range(num_users)
        for movie_id in rng.sample(range(user_id % 2, num_movies, 2), 8)
    ]
