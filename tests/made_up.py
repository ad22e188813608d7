"""Synthetic input tables for the tests. The malformed strings in them are intentional."""

import json
from datetime import UTC, datetime, timedelta
from math import inf, nan

import numpy as np

LARGE_ID = 2**62 + 7
END = datetime(2024, 1, 1, tzinfo=UTC)
DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)
STEPS_PER_DAY = 864_000
NUM_TASTE_GROUPS = 8

# Columns: seq, user_id, item_id, timespent, reaction. Users 1 and 4 are the target users.
SMALL_LOG = [
    (0, 1, 10, 5, 0),
    (1, 1, 11, 0, 0),
    (2, 2, 10, 2, 0),
    (3, 2, 12, 0, 1),
    (4, 3, 11, 0, -1),
    (5, 5, 12, 3, 1),
    (6, 2, 11, 0, 0),
    (7, 4, 13, 0, None),
    (8, 2, 13, 4, -1),
    (9, 5, 12, 3, 0),
    (10, 2, 10, 1, None),
]

# Columns: tree_id, features, thresholds, missing_left, left_child, right_child, leaf_values
TREES = [
    (
        7,
        ["score_main", "e0"],
        [1.0, 0.0],
        [True, False],
        [-1, -2],
        [1, -3],
        [0.5, -0.25, 2.0],
    ),
    (
        2,
        ["e1", "us_read_ratio"],
        [0.5, 1.0],
        [True, True],
        [1, -1],
        [-2, -3],
        [0.125, 4.0, 1.0],
    ),
    (9, ["rank_extra"], [1.0], [False], [-1], [-2], [0.0625, -8.0]),
]


def make_reply_body(*entries: tuple) -> str:
    """Build a well-formed JSON response body from (item, score) pairs."""
    return json.dumps(
        {"result": [{"item": item, "score": score} for item, score in entries]}
    )


def make_feed_row(
    user: object,
    item: object,
    event: str | None,
    event_time: datetime | None,
    delay: timedelta = HOUR,
) -> tuple:
    """Build a feed event row that arrives ``delay`` after its event time."""
    ids = [None if value is None else str(value) for value in (user, item)]
    return ((event_time or END) + delay, event_time, *ids, event, "user", "item")


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with duplicates, ties, nulls, very large and negative IDs, and boundary values."""
    rng = np.random.default_rng(0)
    max_seq = 200 * STEPS_PER_DAY
    ages = [
        days * STEPS_PER_DAY - offset for days in (60, 120, 180) for offset in (0, 1)
    ]
    impressions = [
        (max_seq, LARGE_ID, LARGE_ID, 1440, 9),
        *SMALL_LOG,
        *[
            (max_seq - age, 6 + index % 2, 14 + index // 2, 3, None)
            for index, age in enumerate(ages)
        ],
        (max_seq * 9 // 10, 1, 14, 7, 0),
        (max_seq * 9 // 10 + 1, 1, 17, 0, 0),
        (max_seq - 1, 4, 12, 0, 0),
        (max_seq - 2, -8, -3, 4, 0),
        (max_seq - 3, -8, 99, 2, -2),
        (max_seq - 4, 9, 10, 0, 2),
        (max_seq - 5, 6, 10, -1, 0),
        (max_seq - 6, 7, 10, 2_000_000_000, 0),
    ]

    def make_embedding(*prefix: float | None) -> list:
        return [*prefix, *(rng.integers(-8, 9, 64 - len(prefix)) / 8).tolist()]

    duplicate_embedding = make_embedding()
    items = [
        (10, 1, duplicate_embedding),
        (11, 1, duplicate_embedding),
        (12, None, make_embedding(nan, None)),
        (13, 10, None),
        (14, 2, []),
        (15, 2, [1.0, -1.0]),
        (16, None, [0.0] * 64),
        (17, LARGE_ID, make_embedding(-inf, inf)),
        (18, 3, [*make_embedding(), 5.0]),
        (-3, 3, make_embedding()),
        (LARGE_ID, 3, make_embedding()),
    ]
    scores = [2.0, 2.0, 0.0, -0.0, nan, None, inf, -1.5, 1.0, 2.0, -inf, 0.5]
    candidate_ids = [10, 11, 12, 13, 14, 15, 16, 17, 18, 99, LARGE_ID, -3]
    main_candidates = [
        (user, item, scores[(index + shift) % len(scores)])
        for shift, user in enumerate([1, 2, 3, 5, 6, 7, 77, 404, LARGE_ID, -8])
        for index, item in enumerate(candidate_ids)
    ]
    served_at = END - 20 * DAY
    long_list = [(str(100 + index), 1.0) for index in range(255)]
    responses = [
        (
            1,
            1,
            served_at,
            make_reply_body(("12", 1.0), (18, 2.5e-07), ("012", 3), ("16", 1.0)),
        ),
        (
            1,
            1,
            served_at,
            make_reply_body(("12", 1.0), (18, 2.5e-07), ("012", 3), ("16", 1.0)),
        ),
        (2, 1, served_at, make_reply_body(("12", 1.0))[:-3]),
        (3, 2, served_at, make_reply_body(("10", 1), ("11", 2), ("17", 2))),
        (5, 3, served_at, make_reply_body()),
        (4, 3, served_at, make_reply_body(("10", 1))),
        (6, 404, served_at, make_reply_body(*long_list)),
        (7, 5, served_at, make_reply_body(*long_list, ("x", 1.0))),
        (8, 5, served_at, None),
        (9, 5, served_at, '{"error": "busy"}'),
        (10, 5, served_at, make_reply_body(("12", "1.0"))),
        (11, 2, served_at + DAY, make_reply_body(("17", 0.5), ("10", 0.5))),
    ]
    feed_events = [
        make_feed_row(1, 12, "read-big", served_at),
        make_feed_row(1, 12, "read-big", served_at, 40 * DAY),
        make_feed_row("001", 12, "read-big", served_at, -DAY),
        make_feed_row(1, "018", "like", served_at + 7 * DAY - MICROSECOND),
        make_feed_row(1, 16, "like", served_at + 7 * DAY),
        make_feed_row(1, 13, "non_act", served_at),
        make_feed_row(2, 17, "read-small", served_at + 2 * DAY, DAY),
        make_feed_row(2, 17, "like", served_at + 2 * DAY, DAY + MICROSECOND),
        make_feed_row(2, 10, "like", served_at + 2 * DAY),
        make_feed_row(2, 10, "dislike", served_at - MICROSECOND),
        *[
            make_feed_row(3, 10, "read-big", END - days * DAY)
            for days in (-1, 0, 60, 120, 180)
        ],
        make_feed_row(3, 10, "read-big", END - 180 * DAY + MICROSECOND),
        make_feed_row(3, 10, "like", datetime(1970, 1, 1, tzinfo=UTC) - MICROSECOND),
        make_feed_row(77, 10, "dislike", None),
        *[
            make_feed_row(user, 11, "like", served_at)
            for user in ("", "1.0", " 1", "1\n", "١", None, LARGE_ID)
        ],
        *[
            make_feed_row(1, 11, event, served_at)
            for event in ("Like", "like ", "read‑big", None)
        ],
        (END, served_at, "1", "18", "like", "device", "item"),
        (END, served_at, "1", "18", "like", "user", None),
    ]
    scored_lists = [
        (1, "10, 11,10", "2.5e-07, -1,+.5"),
        (1, "10, 11,10", "2.5e-07, -1,+.5"),
        (1, "011", "3."),
        *[
            (2, "10,11", text)
            for text in (None, "", "1", "1,", "1,nan", "None,1", "1,1e999", "1,2d")
        ],
        *[
            (3, text, "1,2")
            for text in (None, "", " ", "10,x", "10,-1", "10,\t11", "1," + "9" * 19)
        ],
    ]
    return {
        "impressions": impressions,
        "item_meta": items,
        "target_users": [(1,), (1,), (4,), (9,), (77,), (78,)],
        "fresh_items": [
            (item,) for item in (10, 12, 12, 13, 15, 16, 17, 18, 99, -3, LARGE_ID)
        ],
        "main_candidates": [
            *main_candidates,
            *main_candidates[:3],
            (1, 13, 9.0),
            (4, 12, 1.0),
        ],
        "extra_candidates": [
            (user, item, 0.0) for user in (1, 2, 9) for item in candidate_ids[::2]
        ],
        "rec_responses": responses,
        "scored_lists": scored_lists,
        "feed_events": feed_events,
        "ranker_trees": TREES,
    }


def make_clustered_tables(
    num_users: int = 900, num_items: int = 640
) -> dict[str, list[tuple]]:
    """Build tables where most impressions are long reads in the user's taste group, skewed to low item IDs."""
    rng = np.random.default_rng(1)
    num_impressions = 25 * num_users
    user_indices = rng.integers(num_users, size=num_impressions)
    in_group = rng.random(num_impressions) < 0.7
    index_in_group = (
        rng.random(num_impressions) ** 2 * (num_items // NUM_TASTE_GROUPS)
    ).astype(int)
    item_ids = np.where(
        in_group,
        index_in_group * NUM_TASTE_GROUPS + user_indices % NUM_TASTE_GROUPS,
        rng.integers(num_items, size=num_impressions),
    )
    minutes = np.where(in_group, rng.integers(3, 10, num_impressions), 0)
    impressions = [
        (seq, LARGE_ID + 1 + user, item, timespent, 0)
        for seq, (user, item, timespent) in enumerate(
            np.column_stack([user_indices, item_ids, minutes]).tolist()
        )
    ]
    embeddings = np.eye(64)[np.arange(num_items) % NUM_TASTE_GROUPS] + rng.normal(
        0, 0.1, (num_items, 64)
    )
    return {
        "impressions": impressions,
        "item_meta": [
            (item, item % NUM_TASTE_GROUPS, row)
            for item, row in enumerate(embeddings.tolist())
        ],
        "target_users": [(LARGE_ID + 1 + user,) for user in range(0, num_users, 3)],
        "fresh_items": [(item,) for item in range(num_items) if item % 3],
    }
