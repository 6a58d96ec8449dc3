"""Small input tables covering edge cases. All text is synthetic and deliberately malformed."""

import itertools
import math

from tests.support import make_change, make_model_score, make_request, make_review

HEADER = ",asin,helpful,overall,reviewText,reviewTime,reviewerID,reviewerName,summary,unixReviewTime"

TEXTS = [
    None,
    "",
    " ",
    " \t\n",
    "2024 !!!",
    "<b>Great</b> pacing",
    "slow<br/>start",
    "<a\nhref='x'>",
    "x < y and y > z",
    "<> kept <<nested>> <unclosed",
    "<<<",
    "well-made &amp; fun",
    "Not GOOD, don't bother",
    "Café noir \U0001f4da",
    "\n tidy\tend\r\n\v\f",
    "fine\u00a0print\u00a0",
    "\u2003\x1c\x85wide\u3000gap\u200b\u2028",
    "\u0130 \u212aept kept",
    "It is the",
    "  two  spaces  ",
    'a "quoted\\" $1 word\x00',
    "great " * 3_000,
]
WRITTEN_DATES = [
    None,
    "",
    "03 7, 2021",
    "03 07, 2021",
    "3 7, 2021",
    "02 29, 2020",
    "02 30, 2021",
    "13 1, 2021",
    "01 0, 2021",
    "10 10, 1582",
    "01 1, 0000",
    " 03 7, 2021",
    "03 7, 2021\n",
    "2021-03-08",
    "2021-02-30",
    "2021-3-8",
    "last week",
]
EPOCHS = [
    None,
    0,
    -1,
    1_615_075_200,
    1_617_235_199,
    1_617_235_200,
    1_615_075_200_000,
    -62_135_596_800,
    -62_135_596_801,
    253_402_300_799,
    253_402_300_800,
    2**63 - 1,
    -(2**63),
]
RATINGS = [5, 1, 4, 2, 3, None, 0, 6, -1, 2**31 - 1, -(2**31)]
PRODUCTS = [
    "PRODUCT001",
    "PRODUCT002",
    "product001",
    "PRODUCT001 ",
    "PRODUCT001\n",
    "",
    None,
]
VOTES = [
    "[0, 0]",
    "[2, 3]",
    "[3, 2]",
    "3/4",
    "[]",
    "[1,2]",
    "[1, 1234567890]",
    "",
    None,
]
AUTHORS = ["READER1", "reader1", "", None, "READER2"]


def _varied_column_values(index):
    """Return a row's column values, cycling lists of varying length to cover many combinations."""
    choices = {
        "review_text": TEXTS,
        "summary": [*TEXTS, "opens <a tag"],
        "review_time": WRITTEN_DATES,
        "unix_review_time": EPOCHS,
        "overall": RATINGS + [5, 1] * 4,
        "asin": PRODUCTS,
        "helpful": VOTES,
        "reviewer_id": AUTHORS,
    }
    return {column: values[index % len(values)] for column, values in choices.items()}


REVIEWS = [make_review(index, **_varied_column_values(index)) for index in range(400)]

_EDITS = [
    # Out-of-order delivery: the newer version arrives first.
    make_change(1, 1_000, posted=50, received=60, overall=1, asin="PRODUCT002"),
    make_change(2, 1_000, posted=10, received=9_000),
    # Tied timestamps, and a version with a null timestamp.
    make_change(3, 1_001, posted=20),
    make_change(4, 1_001, posted=20, overall=2),
    make_change(5, 1_001, posted=None, overall=4),
    # An edit that makes a review unusable, and one that makes another review usable.
    make_change(6, 1_002, posted=1_439),
    make_change(7, 1_002, posted=1_440, review_text=""),
    make_change(8, 1_003, posted=1, overall=3),
    make_change(9, 1_003, posted=2),
    # Edits to existing reviews, one with all-null values.
    make_change(-5, 0, posted=None, **dict.fromkeys(_varied_column_values(0))),
    make_change(10, 1, posted=-40_000_000),
]
_POSTINGS = [
    make_change(
        100 + n,
        2_000 + n % 150,
        posted=n * 397 % 30_000,
        received=n * 211,
        **_varied_column_values(n),
    )
    for n in range(220)
]
REVIEW_FEED = _EDITS + _POSTINGS + _EDITS[::2] + _POSTINGS[::7]

_REQUESTS = [
    make_request(
        index, text, sent=None if index % 5 == 0 else index * 20, received=index * 21
    )
    for index, text in enumerate(TEXTS)
]
SCORE_REQUESTS = _REQUESTS + _REQUESTS[::3]

_SCORES = [
    0.0,
    -0.0,
    0.07,
    0.1,
    0.29,
    0.3,
    0.5,
    0.57,
    0.58,
    0.99,
    1.0,
    math.nextafter(0.5, 1),
]
_FAILURES = [None, math.nan, math.inf, -0.1, 1.5]
MODEL_SCORES = [
    *(
        make_model_score(n * 3, model, rating, score, PRODUCTS[n % len(PRODUCTS)])
        for model in ("twin_a", "twin_b")
        for n, (rating, score) in enumerate(
            itertools.product([1, 2, 3, 4, 5, 5, 0, 6, -1], _SCORES + _FAILURES)
        )
    ),
    *(make_model_score(n * 2, "Constant", 1 + n % 5, 0.9) for n in range(32)),
    *(make_model_score(n, "one_class", 5, n / 10) for n in range(10)),
    make_model_score(3, "", 1, 0.7),
    make_model_score(3, "always_fails", 5, None),
]

WELL_FORMED_RECORDS = [
    HEADER,
    '1,A,"[1, 2]",5,plain,"03 7, 2021",R,Name,Head,1615075200',
    '"2","A","","5.0","say ""hi"", twice\nand\r\nagain\r","","R"," padded ","\\","-0"',
    '3,A,,2.5,"""",,,,"\n",9223372036854775808',
    "n/a,ASIN,,five,é\U0001f4da,,,,#,1.00",
    '007,"asin ",,2147483648,",",,,,"x,""",+5',
    '4,A,,4,"first\n1,2,3,4,5,6,7,8,9,10\nlast",,,,s, 5',
    ",,,,,,,,,",
    '"","asin",a,b,c,d,e,f,g,h',
    "1,2,3",
    '""',
    " ",
    "1,A,,5,text,,,,s,1,",
    "",
    None,
]
BADLY_QUOTED_RECORDS = [
    '5,A,,5,"never closed,,,,s,1',
    '6,A,,5,stray " quote,,,,s,1',
    '7,A,,5,"closed"early,,,,s,1',
    "8,A,,5,bare\nbreak,,,,s,1",
    "9,A,,5,text,,,,s,1\n",
    "9,A,,5,text,,,,s,1\r",
]
_EXPORTS = {
    "mixed.csv": BADLY_QUOTED_RECORDS + WELL_FORMED_RECORDS * 2,
    "odd name/[1].csv": [
        HEADER,
        "1,2147483648,-2147483648,1.5,9223372036854775808,,x,1,1,1",
    ],
    "only_header.csv": [HEADER],
}
REVIEW_CSV = [
    {
        "record_id": 100 * file_no + n,
        "file_name": name,
        "record_no": n,
        "csv_text": record,
    }
    for file_no, (name, records) in enumerate(_EXPORTS.items())
    for n, record in enumerate(records)
]

STOP_WORDS = ["it", "IS", "The", "not", "don't", "a"]

TABLES = {
    "reviews": REVIEWS,
    "review_csv": REVIEW_CSV,
    "review_feed": REVIEW_FEED,
    "score_requests": SCORE_REQUESTS,
    "live_requests": SCORE_REQUESTS,
    "model_scores": MODEL_SCORES,
    "stop_words": [{"word": word} for word in STOP_WORDS],
}
