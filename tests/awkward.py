"""Rows that stress the rules. All posts, people, addresses and places here are made up for the tests."""

from __future__ import annotations

from tests.support import at, make_submission, post

# Higher than every ID in the sample tables, because rows with the same ID are treated as duplicates.
BASE_ID = 10**15

TEXTS = [
    None,
    "",
    " ",
    "\r\n\t",
    "NA",
    "null",
    "!!!",
    "a",
    "😔",
    "\\",
    '"',
    "a\rb\r\nc\nd",
    " padded ",
    "#hash, comma",
    "I don’t want to live",
    "I don't want to live",
    "self-harm",
    "self harm",
    "self  harm",
    "I was distressed",
    "stress distressed stress",
    "suicidesuicide SUICIDAL",
    "😔😔 overdose " + "é" * 40,
    "İ İVELT ΜΕΛΟΣ lost_ ²³ ٣٤",
    "Check https://a.example/c?d=1 NOW!!! 100% café",
    "see www.x.example/z, ok",
    "HTTP://A.B awww yes http",
    "a12b 3",
    "I cannot CANNOT gonna wannabe Gimme lemme",
    "good GOOD very GOOD",
    "ALL GOOD HERE",
    "GOOD 12",
    "not very good",
    "VERY very barely bad",
    "isn't good, DON'T feel bad",
    "good but bad BUT good",
    "but good",
    "'good' (bad) ,, ?good?",
    "good??",
    "good????",
    "bad!!!!!!",
    "good bad good",
    "very zeroish",
    "barely faintish",
    "never not good",
    "Upper Zor Falls",
    "Zor Falls Clinic",
    "Zor, Falls",
    "Zor Zor zor ZOR",
    "Upper Zor Vale",
    "Home is Zor",
    "Zor_ Zorö",
    "ΜΕΛΟΣ.Next ΜΕΛΟΣ. End",
    "suicide in Dateline and Overline",
    "overdose at Northcap, Southcap or Nullisland",
    "Nowhere Postcodeonly",
    "mail a.b+c@host.example.org or u/some-one, not menu/x or a@b",
    "good " * 3000 + "Zor suicide",
]

POSTS = [
    *(
        post(BASE_ID + i, text, title=None if i % 2 else "", timestamp=at(hours=i))
        for i, text in enumerate(TEXTS)
    ),
    post(
        BASE_ID + 100,
        "attack",
        title="panic",
        likes=None,
        comments=None,
        permalink=None,
        url=None,
    ),
    post(
        BASE_ID + 101,
        "Falls",
        title="Zor",
        likes=-2_147_483_648,
        comments=2_147_483_647,
    ),
    post(
        BASE_ID + 102,
        "Zor suicide",
        likes=250,
        comments=None,
        timestamp=at(microseconds=-1),
        subreddit="calm",
    ),
    # Three rows for the same post; the last no longer contains the crisis term.
    *(
        post(
            BASE_ID + 110 + i,
            "overdose" if i < 2 else "ok",
            post_id="again",
            author="repeat",
        )
        for i in range(3)
    ),
    # Gaps of zero, just under six hours, exactly six hours and many weeks.
    *(
        post(
            BASE_ID + 120 + i,
            "suicide near Dateline, Overline" * (i % 2),
            author="steady",
            timestamp=timestamp,
        )
        for i, timestamp in enumerate(
            [at(), at(), *(at(hours=h, microseconds=-1) for h in (6, 12)), at(weeks=30)]
        )
    ),
    *(
        post(BASE_ID + 130 + i, "suicidal at Dateline Overline", author=name)
        for i, name in enumerate(["[deleted]", "unknown", ""])
    ),
]

SUBMISSIONS = [
    *(
        make_submission(
            BASE_ID + i, f"odd{i}", text, title="anxiety" if i % 2 else None
        )
        for i, text in enumerate(TEXTS)
    ),
    # Tied fetch times, a duplicate delivery, reverted text and a change of community.
    make_submission(BASE_ID + 101, "edited", "suicide", score=5),
    make_submission(BASE_ID + 101, "edited", "suicide", score=5),
    make_submission(BASE_ID + 102, "edited", "[removed]", score=9),
    make_submission(
        BASE_ID + 100, "edited", "suicide", score=None, fetched_at=at(hours=1)
    ),
    make_submission(
        BASE_ID + 103,
        "edited",
        "therapy is good",
        score=-4,
        fetched_at=at(hours=2),
        subreddit="Elsewhere",
    ),
    make_submission(BASE_ID + 104, "blank", None, title=None),
    make_submission(
        BASE_ID + 105, "blank", "", fetched_at=at(microseconds=1), score=2_147_483_647
    ),
    make_submission(
        BASE_ID + 106,
        "bare",
        "ptsd",
        **dict.fromkeys(["created_utc", "score", "num_comments", "author", "url"]),
    ),
    make_submission(
        BASE_ID + 107,
        "early",
        "ptsd",
        created_utc=-0.5,
        author="",
        subreddit="CALM",
        num_comments=-1,
    ),
    make_submission(
        BASE_ID + 108, "future", "ptsd", created_utc=at(weeks=99).timestamp() + 0.75
    ),
]

REVIEWS = [
    {
        "review_id": BASE_ID + i,
        "row_id": row_id,
        "reviewer": "r",
        "reviewed_at": reviewed_at,
        "label": label,
        "fold": "train",
    }
    for i, (row_id, reviewed_at, label) in enumerate(
        [
            (BASE_ID + 110, at(), "High-Risk"),
            (BASE_ID + 110, at(hours=24), "Low Concern"),
            (BASE_ID + 110, at(hours=24, microseconds=1), None),
            (BASE_ID + 111, at(microseconds=-1), "High-Risk"),
            (-1, at(), "High-Risk"),
        ]
    )
] * 2

GEOCODES = [
    {
        "location": name,
        "latitude": latitude,
        "longitude": longitude,
        "full_address": address,
    }
    for name, latitude, longitude, address in [
        ("Zor", 10.0, 20.0, "Zor, Vale , 12345, Zorland"),
        ("ZOR", 10.0, 20.0, "Zor, Zorland"),
        ("Zor Falls", 10.1, 20.1, "Zorland"),
        ("Dateline", -16.0, 180.0, "Dateline,, Isles"),
        ("Overline", -16.1, -179.9, "Overline, Isles"),
        ("Northcap", 90.0, 0.0, "Ice"),
        ("Southcap", -89.7, 77.0, "Ice"),
        ("Nullisland", 0.0, 0.0, "Sea"),
        ("Postcodeonly", -0.2, -0.2, "99"),
    ]
]

RESPONSES = [
    {
        "response_id": BASE_ID + i,
        "location": name,
        "answered_at": at(hours=hour),
        "status": status,
        "answer": answer,
    }
    for i, (name, hour, status, answer) in enumerate(
        [
            ("Zor", 1, "ok", {"latitude": 1.0, "longitude": 1.0, "address": "first"}),
            ("Zor", 1, "ok", {"latitude": 2.0, "longitude": 2.0, "address": None}),
            ("Zor", 0, "ok", {"latitude": 3.0, "longitude": 3.0, "address": "late"}),
            ("Zor", 2, "ok", {"latitude": None, "longitude": 4.0, "address": "half"}),
            ("Zor", 3, "error", None),
            ("Nowhere", 3, "error", None),
            (
                "HOME",
                0,
                "ok",
                {"latitude": 5.0, "longitude": 5.0, "address": "generic"},
            ),
        ]
    )
]

EDGE_CASE_ROWS = {
    "posts": POSTS,
    "submissions": SUBMISSIONS,
    "post_reviews": REVIEWS,
    "geocodes": GEOCODES,
    "geocode_responses": RESPONSES,
    "gazetteer": [
        *({"alias": place["location"], "kind": "GPE"} for place in GEOCODES),
        {"alias": "Nowhere", "kind": "GPE"},
        {"alias": "Upper Zor", "kind": "LOC"},
        {"alias": "Zor Falls Clinic", "kind": "ORG"},
    ],
    "sentiment_lexicon": [
        {"token": "zeroish", "kind": "valence", "weight": 0.0},
        {"token": "faintish", "kind": "valence", "weight": 0.1},
    ],
    "requested_subreddits": [
        {"ord": BASE_ID + i, "subreddit": name}
        for i, name in enumerate(["cALM", "Calm", "NobodyPostsHere"])
    ],
}
