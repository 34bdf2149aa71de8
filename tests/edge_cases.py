"""Six small tables of edge-case rows. All data, including the corrupt lines, is synthetic."""

import random

DAY = 86_400
JANUARY_2024 = 1_704_067_200
MAX_BIGINT = 2**63 - 1

MOVIES = [
    (1, "Plain Tale (2001)", "Drama"),
    (2, "Owl, The (1990)", "Comedy|Drama"),
    (3, '"Tin" Moon, A (1991)', "Musical"),
    (4, "Twin (2000)", "Drama"),
    (5, "Twin (2000)", "Horror"),
    (6, "Echo (2005)", "Drama"),
    (7, "Echo (2005)", "Drama"),
    (8, "Padded (2011) ", "Thriller"),
    (9, "Élan (1999)", "(no genres listed)"),
    (10, "lower case", "Comedy"),
    (11, "Never Rated (2010)", "Drama"),
]

# Movie 1 averages exactly 4.0, 2 has exactly 10 reviews, 4 and 5 meet the thresholds only if
# aggregated together, 6 and 7 tie on everything but id, and 99 is not in the catalog.
SCORES = {
    1: [4.0] * 11,
    2: [5.0] * 10,
    3: [4.0] * 10 + [4.5],
    4: [4.5] * 6,
    5: [5.0] * 7,
    6: [4.5] * 11,
    7: [4.5] * 11,
    8: [0.5],
    9: [3.0],
    10: [2.0],
    99: [4.5] * 12,
}
RATINGS = [
    (user_id, movie_id, score, 1_600_000_000 + user_id)
    for movie_id, scores in SCORES.items()
    for user_id, score in enumerate(scores, 1)
]

EDGE_CASE_MOVIES = [
    (None, "No Id (1980)", "Drama"),
    (None, None, None),
    (12, None, None),
    (13, "", ""),
    (14, "Copied (1970)", "Drama||Drama"),
    (14, "Copied (1970)", "Drama||Drama"),
    (15, "Retitled (1960)", "Horror"),
    (15, "Retitled, The (1975)", "Comedy|(no genres listed)"),
    (16, "Tab\there (2002)", "Musical"),
    (17, " back\\slash # (2001-2004)", "Thriller"),
    (18, "\N{FULLWIDTH LATIN CAPITAL LETTER Z} (2020)", "Horror"),
    (18, "\N{FERRIS WHEEL} (2020)", "Horror"),
    (19, "\N{BYTE ORDER MARK}Marked (1950)\N{LINE SEPARATOR}", "Drama"),
    (20, "ELAN(1999)", "Comedy"),
    (21, "?!", "Comedy"),
    (22, "...", "Musical"),
    (-3, "Negative (0005)", "Drama"),
    (MAX_BIGINT, 'Last "', "Horror"),
]

EDGE_CASE_MOVIE_LINES = [
    "",
    " ",
    "movieId,title,genres",
    '"movieId","title","genres"',
    "MOVIEID,TITLE,GENRES",
    "30",
    "31,Two Fields",
    "32,Four,Fields,Here",
    '33,"Unclosed',
    '34,Stray " Quote,Drama',
    '35,"Closed"Early,Drama',
    '"36","All ""Quoted""",""',
    "+037,Signed,Drama",
    " 38,Padded Id,Drama",
    '39,"',
    f"{MAX_BIGINT + 1},Overlong,Drama",
    '40,"' + 'long, ""long"" ' * 1_500 + '",Drama',
]

EDGE_CASE_RATING_LINES = [
    "",
    " ",
    "userId,movieId,rating,timestamp",
    "userId,1,5.0,1",
    '"userId",1,5.0,1',
    "guest,2,5.0,1",
    "1,3",
    "1,3,4.5",
    "1,3,4.5,1,mobile",
    '"1","3","4.5",""',
    '1,3,"4.5,1',
    '1,3,"4,5",1',
    '1,3,4.5,1"',
    "1, 3, 4.5, 1",
    "1;3;4.5;1",
    "1,+003,+4.5,-1",
    "1,3,NaN,1",
    "1,3,4.,1",
    "1,3,4e0,1",
    "1,3.0,4.5,1",
    "1,\N{ARABIC-INDIC DIGIT THREE},4.5,1",
    "1,3,4.5,1\N{NEXT LINE}",
    "1,3,4.5,2020-01-01",
    f"1,{MAX_BIGINT + 1},4.5,1",
    f"1,{MAX_BIGINT},4.5,{-MAX_BIGINT - 1}",
    ",,,",
    *[f"1,{movie_id},4.5,1" for movie_id in range(30, 41) for _ in range(11)],
]


def csv_line(row: tuple) -> str:
    fields = ["" if value is None else str(value) for value in row]
    quoted = [
        '"' + f.replace('"', '""') + '"' if "," in f or '"' in f else f for f in fields
    ]
    return ",".join(quoted)


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    movies = MOVIES + EDGE_CASE_MOVIES
    ratings = RATINGS + [_random_rating(rng) for _ in range(900)]
    ratings += rng.choices(ratings, k=30)
    ratings += [(user_id, 23, None, 1_650_000_000) for user_id in range(12)]
    ratings += [
        (500 + user, 500 + movie, 3.0, None)
        for user in range(12)
        for movie in range(11)
    ]

    movie_lines = [csv_line(row) for row in movies]
    rating_lines = [csv_line(row) for row in ratings]
    return {
        "movies": movies,
        "ratings": ratings,
        "movie_lines": _build_line_archive(
            {
                "with header.csv": ["movieId,title,genres", *movie_lines],
                "odd.csv": EDGE_CASE_MOVIE_LINES,
            }
        ),
        "rating_lines": _build_line_archive(
            {
                "001": ["userId,movieId,rating,timestamp", *rating_lines[:500]],
                "no=header%.csv": rating_lines[500:],
                "_only_header.csv": ["userId,movieId,rating,timestamp"],
                "marked.csv": ["\N{BYTE ORDER MARK}1,1,4.0,1", "2,1,4.0,1"],
                "odd.csv": EDGE_CASE_RATING_LINES,
            }
        ),
        "rating_feed": _generate_feed(rng, ratings),
        "movie_updates": _updates(rng, movies),
    }


def _random_rating(rng: random.Random) -> tuple:
    """Generate a rating with skewed keys: one movie and one user each get a third of the rows."""
    user_id = rng.choice([*range(1, 31), -1, MAX_BIGINT, None] + [40] * 16)
    movie_id = rng.choice([*range(12, 23), 98, -3, MAX_BIGINT, None] + [20] * 7)
    scores = (
        [4.0, 4.5, 5.0] * 6
        if movie_id in (12, 13, 15, 16, 18, 19)
        else [1.0, 3.25, 4.0, 5.0] * 4
    )
    rated_at = (
        1_685_000_000 + rng.randrange(200) * DAY + rng.choice([0, 0, DAY - 1, 1_234])
    )
    edge_case_time = rng.choice(
        [None, 0, -1, rated_at * 1_000, 4_000_000_000, 3_999_999_999, 1, MAX_BIGINT]
    )
    score = rng.choice([*scores, 0.5, None, rng.choice([-1.0, 0.0, 5.5, 10.0])])
    return user_id, movie_id, score, edge_case_time if rng.random() < 0.08 else rated_at


def _build_line_archive(files: dict[str, list[str]]) -> list[tuple]:
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return rows[::-1]


def _generate_feed(rng: random.Random, history: list[tuple]) -> list[tuple]:
    lags = [
        0,
        60,
        1_800,
        1_801,
        3_600,
        3_601,
        -3_600,
        -3_601,
        DAY,
        3 * DAY,
        3 * DAY + 1,
    ]
    messages, rows = [], []
    for delivery in (1, 2, 3, 5, 12, 13, 28):
        for _ in range(90):
            received_at = JANUARY_2024 + (delivery - 1) * DAY + rng.randrange(6) * 1_800
            user_id, movie_id, score, edge_case_time = _random_rating(rng)
            rated_at = (
                edge_case_time if rng.random() < 0.1 else received_at - rng.choice(lags)
            )
            message = user_id, movie_id, score, rated_at, rng.random() < 0.1
            if rng.random() < 0.15:
                message = rng.choice(
                    [*messages, *[(*row, False) for row in history[::10]]]
                )
            messages.append(message)
            rows.append((delivery, received_at, *message))
    rows.append((29, JANUARY_2024 + 28 * DAY, 1, 1, None, None, True))
    feed_ids = rng.sample(range(10_000), len(rows))
    return [(feed_id, *row) for feed_id, row in zip(feed_ids, rows, strict=True)]


def _updates(rng: random.Random, movies: list[tuple]) -> list[tuple]:
    rows = []
    targets = [row for row in movies if row[0]] + [(50, "New", None)] * 4
    for update_id in rng.sample(range(1_000), 40):
        movie_id, title, genres = rng.choice(targets)
        change = rng.choice(
            [(title, genres, False), (None, genres, False), (None, None, True)]
        )
        rows.append((update_id, movie_id, *change, JANUARY_2024 + rng.randrange(3)))
    return [
        *rows,
        *rows[:3],
        (1_000, 51, None, None, True, 1),
        (1_001, 52, None, None, False, 1),
    ]
