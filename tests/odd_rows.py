"""Small synthetic input tables covering as many edge cases as the schemas allow.

Includes negative, zero and very large IDs; orphaned foreign keys; a hierarchy with cycles and a deep chain; skew on one
image, one user and one image-user pair; change log deletes for nonexistent votes; and calendar boundary timestamps.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.building import make_edit
from votemart.functions.grains import DIMENSIONS, GRAINS, grain_dimensions

UNKNOWN_ID = 777_777

USERS = [-3, 0, 2**40, *range(1, 38)]
IMAGES = [-7, 0, 2**41, *range(1, 28)]
TAGS = [-1, 0, *range(1, 7)]

# Two trees, a three-node cycle with a child, a self-referencing category, a missing parent, and a 27-node chain.
PARENTS = {
    -1: None,
    0: -1,
    1: 0,
    2: 0,
    3: None,
    4: 3,
    10: 11,
    11: 12,
    12: 10,
    13: 12,
    14: 14,
    15: UNKNOWN_ID,
    16: 15,
}
PARENTS |= {100: 3} | {category: category - 1 for category in range(101, 127)}
USED_CATEGORIES = [-1, 0, 1, 2, 2, 4, 10, 13, 14, 16, 126, None, UNKNOWN_ID]

BOUNDARY_TIMESTAMPS = [
    datetime(2021, 1, 1, 12),
    datetime(2021, 1, 4, 19, 59, 59, 999_999),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29, 5, 59, 59),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 30, 11, 59, 59),
    datetime(2024, 12, 31, 23, 30),
    datetime(2025, 3, 31, 6),
]
TIME_OFFSETS = [
    timedelta(0),
    timedelta(minutes=30),
    timedelta(minutes=60, microseconds=1),
    timedelta(hours=168),
]
FEED_START = datetime(2025, 10, 31, 23, 40)

TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "\\N",
    'a "quoted", word',
    "two\nlines\r\n",
    "ünï 字 😀",
    "x" * 255,
]
TIMESTAMP_STRINGS = [
    *[None, "DEFAULT", "2025-03-09 02:30:00", "2024-02-29 23:59:59"] * 6,
    *[
        "",
        "default",
        "2025-02-29 00:00:00",
        "2025-10-01T00:00:00",
        "2025-10-01 24:00:00",
        "2025-10-01 00:00:60",
    ],
    *[
        "0000-01-01 00:00:00",
        "2025-10-01 00:00:00\n",
        " 2025-10-01 00:00:00",
        "2025-1-1 00:00:00",
        "2025-10-01",
    ],
]


def _random_timestamp(rng: random.Random) -> datetime:
    return rng.choice(BOUNDARY_TIMESTAMPS) + rng.choice(TIME_OFFSETS)


def _random_vote_key(rng: random.Random) -> tuple[int, int]:
    image_id = rng.choice(
        [IMAGES[0], rng.choice([*IMAGES[:-3], UNKNOWN_ID]), rng.choice(IMAGES[:12])]
    )
    return image_id, rng.choice(
        [USERS[0], rng.choice([*USERS, UNKNOWN_ID]), rng.choice(USERS[:6])]
    )


def _duplicate_and_shuffle(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Return the rows in random order with duplicates added, most of them of a single row."""
    rows = [*rows, *rng.sample(rows, 10), *[rows[5]] * 30]
    rng.shuffle(rows)
    return rows


def _generate_base_tables(rng: random.Random) -> dict[str, list]:
    owners = [USERS[index % 5] for index in range(len(IMAGES) - 6)] + [
        UNKNOWN_ID,
        *USERS[10:15],
    ]
    vote_keys = list(dict.fromkeys(_random_vote_key(rng) for _ in range(900)))
    return {
        "users": [
            (
                user,
                f"u{user}",
                f"u{user}@example.com",
                rng.choice([None, *BOUNDARY_TIMESTAMPS]),
            )
            for user in USERS
        ],
        "categories": [
            (category, f" c>{category} ", parent)
            for category, parent in PARENTS.items()
        ],
        "images": [
            (
                image,
                owner,
                category,
                "",
                rng.choice(TEXTS),
                rng.choice(TEXTS),
                rng.choice([None, *BOUNDARY_TIMESTAMPS]),
            )
            for image, owner, category in zip(IMAGES, owners, [2, *USED_CATEGORIES * 3])
        ],
        "votes": [
            (-index, *key, rng.choice([1, 1, 1, -1]), _random_timestamp(rng))
            for index, key in enumerate(vote_keys)
        ],
        "tags": list(
            zip(
                TAGS,
                ["", "sea", "Sea", "sea ", "café", "cafe\u0301", "x" * 50, "unused"],
            )
        ),
        "image_tags": sorted(
            {
                (
                    rng.choice([*IMAGES, UNKNOWN_ID]),
                    rng.choice([*TAGS[:-1], 0, 0, UNKNOWN_ID]),
                )
                for _ in range(110)
            }
        ),
    }


def _generate_vote_feeds(rng: random.Random) -> dict[str, list]:
    changes, commands = [], []
    for seq in range(-20, 220):
        vote_key = (IMAGES[0], USERS[0]) if seq % 3 == 0 else _random_vote_key(rng)
        event_time = FEED_START + timedelta(seconds=10 * seq)
        op = rng.choice(["INSERT", "DELETE"])
        value = rng.choice([1, -1])
        changes.append(
            (
                seq,
                op,
                *vote_key,
                value,
                rng.choice([event_time, _random_timestamp(rng)]),
                event_time,
            )
        )
        command = [
            seq * 2**33,
            op,
            *vote_key,
            value,
            rng.choice([None, _random_timestamp(rng)]),
            event_time,
        ]
        if rng.random() < 0.4:
            column_index = rng.randint(1, 4)
            invalid_values = {
                1: ["UPDATE"] * 5 + [None, "", "insert", "DELETE "],
                4: [None, 0, 2],
            }
            command[column_index] = rng.choice(
                invalid_values.get(column_index, [None, UNKNOWN_ID])
            )
        commands.append(tuple(command))
    # Insert and then delete this image's only vote, and add an UPDATE with a null key and value.
    commands += [
        (1, "INSERT", IMAGES[-1], 5, 1, None, FEED_START),
        (2, "DELETE", IMAGES[-1], 5, 9, None, FEED_START),
    ]
    commands += [(3, "UPDATE", None, None, None, None, FEED_START)]
    changes += [(500, "DELETE", IMAGES[-2], 5, 1, BOUNDARY_TIMESTAMPS[2], FEED_START)]
    return {
        "vote_changes": _duplicate_and_shuffle(rng, changes),
        "vote_commands": _duplicate_and_shuffle(rng, commands),
    }


def _generate_corrections(rng: random.Random) -> list[dict]:
    rows = []
    for seq in range(200):
        dimensions = (
            grain_dimensions(rng.choice(["year"] * 6 + list(GRAINS)))
            if seq % 9
            else rng.sample(DIMENSIONS, 3)
        )
        values = {name: rng.choice([1, 1, 1, 1, 0, 6, 60]) for name in dimensions}
        if "day_period" in values:
            values["day_period"] = rng.choice(["night", "night", "Night", ""])
        deltas = {
            "d_pos": rng.choice([1, -1, 40]),
            "d_neg": rng.randint(-1, 1),
            "d_tot": rng.randint(-1, 1),
        }
        base_key = {
            "category_id": rng.choice([0, 2, 2, 14, None, UNKNOWN_ID]),
            "year": rng.choice([2024] * 5 + [-1, None]),
        }
        rows.append(
            {
                "seq": seq,
                "event_at": _random_timestamp(rng),
                **base_key,
                **values,
                **deltas,
            }
        )
    return rows


def _generate_edits(rng: random.Random) -> list[dict]:
    requests = [
        *(("delete_user", user) for user in (USERS[1], USERS[1], 20, None, UNKNOWN_ID)),
        *(
            ("delete_image", image)
            for image in (IMAGES[1], IMAGES[4], IMAGES[9], None, UNKNOWN_ID)
        ),
        *(
            ("delete_category", category)
            for category in (0, 1, 11, 110, None, UNKNOWN_ID)
        ),
        *(("delete_tag", tag) for tag in (0, 0, 3, None, UNKNOWN_ID)),
        *(
            ("move_category", *move)
            for move in (
                (3, 4),
                (4, 2),
                (4, 3),
                (4, UNKNOWN_ID),
                (14, None),
                (UNKNOWN_ID, 3),
            )
        ),
    ]
    for _ in range(40):
        image_id = rng.choice([IMAGES[0], rng.choice([*IMAGES, None, UNKNOWN_ID])])
        event_time = FEED_START + timedelta(seconds=30 * rng.randint(0, 70))
        requests.append(
            ("move_image", image_id, rng.choice(USED_CATEGORIES), event_time)
        )
    return [
        *(make_edit(seq, *request) for seq, request in enumerate(requests)),
        make_edit(-1, "Delete_user", USERS[2]),
    ]


def _generate_imports(rng: random.Random) -> dict[str, list]:
    names = [
        *(f"n{number}" for number in range(40)),
        "u1",
        "U1",
        "",
        None,
        "😀" * 50,
        "😀" * 51,
    ]
    emails = [
        *(f"n{number}@example.com" for number in range(40)),
        "u2@example.com",
        None,
        "e" * 101,
        *["none"] * 20,
    ]
    tag_names = [
        "sea",
        "sea",
        "SEA",
        "",
        "cafe\u0301",
        "new",
        "newer",
        None,
        "x" * 50,
        "x" * 51,
    ]

    def random_requested_id() -> int | None:
        return rng.choice([None] * 6 + [-50, 0, 60, 60, 61, 2**42])

    signups = [
        (
            line_no,
            random_requested_id(),
            rng.choice(names),
            rng.choice(emails),
            rng.choice(TIMESTAMP_STRINGS),
        )
        for line_no in range(-5, 140)
    ]
    uploads = [
        {
            "line_no": line_no,
            "id": random_requested_id(),
            "user_id": rng.choice([*USERS[:12], None, UNKNOWN_ID]),
            "category_id": rng.choice(USED_CATEGORIES),
            "url": rng.choice(["a.jpg"] * 9 + ["", None]),
            "title": rng.choice([*TEXTS, "x" * 256]),
            "uploaded_at": rng.choice(TIMESTAMP_STRINGS),
            "tag_names": rng.choice(
                [None, [], rng.choices(tag_names, k=4), rng.choices(tag_names, k=2)]
            ),
        }
        for line_no in range(-5, 120)
    ]
    return {"user_signups": signups[::-1], "image_uploads": uploads[::-1]}


def _generate_category_requests(rng: random.Random) -> list[tuple]:
    names = [
        *(f"c{number}" for number in range(110)),
        " c>1 ",
        "",
        None,
        "😀" * 100,
        "😀" * 101,
        *["new"] * 25,
    ]
    ids = [*range(200, 250), 0, -9, UNKNOWN_ID]
    base_parent_ids = [None, 12, 126]
    rows = [
        (
            line_no,
            rng.choice([None, *rng.sample(ids, 2)]),
            rng.choice(names),
            rng.choice(base_parent_ids + rng.sample(ids, 5)),
        )
        for line_no in range(-5, 150)
    ]
    # Add a 12-level branch, a self-referencing category, and a two-node cycle.
    rows += [
        (line_no, line_no + 100, f"deep{line_no}", line_no + 99 if line_no > 200 else 4)
        for line_no in range(200, 212)
    ]
    return [
        *rows,
        (300, 400, "self", 400),
        (301, 401, "one", 402),
        (302, 402, "other", 401),
    ][::-1]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    feeds = {
        "periodic_deltas": _generate_corrections(rng),
        "catalog_edits": _generate_edits(rng),
        **_generate_vote_feeds(rng),
    }
    return {
        **feeds,
        **_generate_imports(rng),
        **_generate_base_tables(rng),
        "category_requests": _generate_category_requests(rng),
    }
