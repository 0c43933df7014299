"""Small input tables built from random combinations of edge-case values, with a fixed seed.

All data is synthetic, including the deliberately malformed ids, JSON and text.
"""

import math
from datetime import date, datetime, timedelta
from random import Random

YESTERDAY_START = 1_544_976_000
SECONDS_PER_DAY = 86_400

LEXICON = [
    ("研究", "v", 50),
    ("研究生", "n", 8),
    ("生命", "n", 40),
    ("命", "n", 3),
    ("起源", "n", None),
    ("好看", "a", 90),
    ("哈哈", "o", 30),
    ("哈哈哈", "o", 0),
    ("剧情", "n", 70),
    ("情节", "n", 60),
    ("北京", "ns", 20),
    ("我们", "r", 80),
    ("这个", "rz", 80),
    ("没类", None, 5),
    ("因为", "c", 60),
    ("……", "w", 10),
    ("new york", "en", 2),
    ("Nice", "en", 2),
    ("𠀀𠀁", "n", 1),
    ("  ", "n", 1),
    ("", "n", 1),
]
TEXT_FRAGMENTS = [word for word, _, _ in LEXICON] + [
    "生",
    "哈",
    "节",
    "神作",
    "，",
    "\n",
    "👍",
    "nice",
]
TITLES = [
    *(
        "未命名",
        "未命名",
        "星海旅人",
        "星海旅人 ",
        "星海 旅人传",
        "星海旅人记",
        "",
        "星",
        None,
    ),
    *(
        "星海旅人 第2季",
        "星海旅人 第二季",
        "星海旅人 第02季",
        "山城第0季",
        "山城第２季",
    ),
    *("山城第10000季", "山城第99999999999季", "山城第1季第1季第3季", "第一季和第二季"),
]
ALIASES = [None, "", "/", "旅人 第2季/山城 第三季", " 别名 /第12季", "别名", "星海旅人"]
BAD_JSON = [
    None,
    "",
    "[]",
    "null",
    '["科幻"',
    '{"name":"科幻"}',
    "[1]",
    '["科幻"] x',
    "[null]",
]
GENRE_OBJECTS_JSON = [
    '[{"id":1,"name":"科幻"},{"id":2}]',
    '[{"name":"\\u683c斗"},{"name":"格斗"}]',
]
GENRE_STRINGS_JSON = ['["科幻",null," 日常"]', '["\\u683c斗","格斗"]']
DAYS = [None, date(2018, 12, 14), date(2018, 12, 17), *[date(2018, 12, 18)] * 3]
MEDIA_IDS = [None, 7, 7, 7, 7, 7, 2**40, *range(10, 24)]
SEASON_IDS = [None, -3, 2**40, *range(1, 40)]


def make_edge_case_tables() -> dict[str, list]:
    """Return the rows of every input table, keyed by table name."""
    rng = Random(7)
    return {
        "lexicon": LEXICON,
        "stop_words": [("因为",), ("因为",), ("好看 ",), ("",), ("THE",)],
        "item_tags": _make_item_tags(rng),
        "long_ratings": _make_ratings(rng, 80),
        "short_ratings": _make_ratings(rng, 600),
        "embeddings": _make_embeddings(rng),
        "documents": _make_documents(rng),
        **_make_reviews(rng),
        **_make_catalogs(rng),
        "tagged_sentences": _make_tagged_sentences(rng),
    }


def _make_item_tags(rng: Random) -> list[tuple]:
    tags = ["热门"] * 8 + [
        "",
        " a",
        "A",
        "a",
        "甲，乙",
        "𠀀",
        *(f"t{n}" for n in range(24)),
    ]
    tag_strings = [",".join(rng.choices(tags, k=rng.randint(1, 6))) for _ in range(45)]
    tag_strings += [
        None,
        "",
        ",",
        ",,a",
        "a,,",
        *["x,y,z"] * 14,
        "z,y,x",
        "x,x,y,y,z,z",
    ]
    rows = [(rng.choice(SEASON_IDS), metadata) for metadata in tag_strings]
    return (
        rows
        + rows[:4]
        + [(5, metadata) for metadata in tag_strings[:12]]
        + [(None, "x,y,z")]
    )


def _random_ctime(rng: Random) -> int | None:
    edge_cases = [
        None,
        0,
        -5,
        YESTERDAY_START - 1,
        YESTERDAY_START,
        YESTERDAY_START + SECONDS_PER_DAY,
        2**31 - 1,
    ]
    return rng.choice(
        edge_cases
        + [YESTERDAY_START + rng.randint(-8 * SECONDS_PER_DAY, SECONDS_PER_DAY)] * 12
    )


def _make_ratings(rng: Random, count: int) -> list[tuple]:
    user_ids = [None, -1, 2**45, 1_400_000, 4_999_999, *[1] * 15, *range(2, 40)]
    column_values = (
        [None, *range(60)],
        MEDIA_IDS,
        user_ids,
        [None, 0, 2, 4, 6, 8, 8, 10, 10],
    )
    rows = [(*map(rng.choice, column_values), _random_ctime(rng)) for _ in range(count)]
    return rows + rows[:10] + [(1, 99, 2, 0, YESTERDAY_START - 1)]


def _make_reviews(rng: Random) -> dict[str, list]:
    def random_text() -> str | None:
        typical_text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25)))
        return rng.choice(
            [None, "", " ", "哈" * 301, "研究生命起源", *[typical_text] * 15]
        )

    def random_crawl_time() -> datetime | None:
        hours = rng.choice([0, 24, 48, *[rng.randint(-200, 70)] * 4])
        return rng.choice(
            [None, *[datetime(2018, 12, 15, 19) + timedelta(hours=hours)] * 9]
        )

    def random_review_id() -> int | None:
        return rng.choice([None, 2**33, *range(60)])

    doc_ids = [
        *map(str, range(70)),
        *(f"0{n}" for n in range(20)),
        "5c1f",
        "",
        "3 ",
        "9" * 19,
    ]
    media_ids = [*map(str, MEDIA_IDS), "", "07", "7 ", "x7", "9" * 19]
    short_review_ids = {
        f"{rng.choice(media_ids)}{(review_id := random_review_id())}": review_id
        for _ in range(260)
    }
    return {
        "review_summaries": [
            (key, _random_ctime(rng), random_crawl_time())
            for key in rng.sample(doc_ids, 75)
        ],
        "review_details": [
            (
                key,
                random_review_id(),
                rng.choice([None, *media_ids]),
                random_text(),
                random_crawl_time(),
            )
            for key in rng.sample(doc_ids, 80)
        ],
        "short_reviews": [
            (key, review_id, random_text(), _random_ctime(rng), random_crawl_time())
            for key, review_id in {**short_review_ids, "712x": 12, "1": 12345}.items()
        ],
    }


def _make_catalogs(rng: Random) -> dict[str, list]:
    def make_listings(**column_values: list) -> list[dict]:
        column_values |= {
            "region": [None, "", "日本", "中国"],
            "views": [None, 0, 5, 2**40],
        }
        column_values |= {"score": [None, 0.0, 7.5, 9.1], "create_date": DAYS}
        rows = [
            {name: rng.choice(values) for name, values in column_values.items()}
            for _ in range(90)
        ]
        return [{**row, "id": key} for key, row in enumerate(rows + rows[:5])]

    flag_values = [None, 0, 1, 1]
    string_ids = [None, "a", "B", "b", "10", "9", "𠀀", "￠"]
    genre_json_values = BAD_JSON + GENRE_OBJECTS_JSON + GENRE_STRINGS_JSON * 4
    return {
        "catalog_main": make_listings(
            season_id=SEASON_IDS,
            media_id=MEDIA_IDS,
            title=TITLES[:4] + TITLES[6:],
            favorites=[None, 3],
            is_finish=flag_values,
            can_watch=flag_values,
            types=BAD_JSON + GENRE_STRINGS_JSON + GENRE_OBJECTS_JSON * 4,
        ),
        "catalog_portal": make_listings(
            season_id=string_ids, title=TITLES, types=genre_json_values
        ),
        "catalog_video": make_listings(
            season_id=string_ids,
            title=TITLES[2:],
            types=[None, "", "//", "科幻/ 日常//科幻"],
        ),
        "catalog_critic": make_listings(
            season_id=SEASON_IDS,
            name=TITLES + [f"孤岛{n}" for n in range(30)],
            alias=ALIASES + [None] * 20,
            rating_value=[None, 6.0, 8.5],
            types=genre_json_values,
        ),
    }


def _make_embeddings(rng: Random) -> list[tuple]:
    vectors = [[rng.gauss(0, 0.6) for _ in range(4)] for _ in range(40)]
    vectors += [vectors[0]] * 14 + [
        [2 * x for x in vectors[0]],
        [0.0] * 4,
        [0.0, -0.0, 0.0, 0.0],
    ]
    vectors += [None, [], [1.0, 0.5], [1.0, 0.75], [3.0]]
    vectors += [
        [1.0, 1.0, 1.0, invalid] for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    return list(enumerate(vectors, -2))


def _make_documents(rng: Random) -> list[tuple]:
    words = [
        "The",
        "the",
        "Straße",
        "l'été",
        "ÉTÉ",
        "a",
        "b2b",
        "naïve",
        "café",
        "汉字",
        "--",
    ]
    texts = [None, "", *(" ".join(rng.choices(words, k=12)) for _ in range(20))]
    return [
        (key, rng.choice([None, "", "web", "web"]), text)
        for key, text in enumerate(texts)
    ]


def _make_tagged_sentences(rng: Random) -> list[tuple]:
    tokens = [(word, pos) for word, pos, _ in LEXICON]
    tokens += [
        None,
        (None, "n"),
        ("研究", "n"),
        ("神作", "n"),
        ("王小", "nr"),
        ("\n", None),
    ]
    sentences = [
        None,
        [],
        *(rng.choices(tokens, k=rng.randint(1, 9)) for _ in range(60)),
    ]
    subsets = [None, "test", "train", "train"]
    return [
        (key, rng.choice(subsets), tokens)
        for key, tokens in enumerate(sentences + sentences[:9])
    ]
