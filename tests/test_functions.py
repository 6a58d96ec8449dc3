import string
import time
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from starsift.functions import dates, numbers, text
from starsift.functions.labels import RatingScale, confidence, predicted_label
from starsift.operators.terms import TermRules
from tests import awkward

dirty_texts = st.lists(
    st.text("<<>>aZ1 \t\n\x1c\x85\xa0é\u200bK$\\", max_size=12), min_size=60
)


def evaluate(spark, column_fn, values, data_type=None):
    df = spark.createDataFrame(pa.table({"value": pa.array(values, data_type)}))
    return df.select(column_fn(F.col("value"))).toArrow()[0].to_pylist()


def assert_maps(spark, column_fn, expected):
    assert dict(zip(expected, evaluate(spark, column_fn, list(expected)))) == expected


def clean_by_hand(raw):
    valid_chars, position = [], 0
    while position < len(raw):
        character = raw[position]
        tag_end = raw.find(">", position) if character == "<" else -1
        if character in string.ascii_letters or character.isspace():
            valid_chars.append(character)
        position = max(position, tag_end) + 1
    return "".join(valid_chars).strip().lower()


def test_clean_text(spark):
    expected = {
        None: "",
        "2024 !!!": "",
        "<b>Great</b> pacing": "great pacing",
        "slow<br\n/>start": "slowstart",
        "x < y and y > z": "x  z",
        "well-made &amp; fun": "wellmade amp fun",
        "Café <noir": "caf noir",
        "\n tidy\tend \n": "tidy\tend",
        "fine print ": "fine print",
    }
    assert_maps(spark, text.clean_text, expected)


@settings(max_examples=15, deadline=None, database=None)
@given(dirty_texts)
def test_clean_text_matches_reference_and_is_idempotent(spark, texts):
    def build_result_struct(raw):
        cleaned_col = text.clean_text(raw)
        return F.struct(
            cleaned_col, text.clean_text(cleaned_col), text.has_letters(raw)
        )

    actual = [
        tuple(row.values()) for row in evaluate(spark, build_result_struct, texts)
    ]
    assert actual == [
        (cleaned, cleaned, cleaned != "") for cleaned in map(clean_by_hand, texts)
    ]


def test_keep_letters_retains_only_ascii_letters_and_whitespace(spark):
    all_chars = "".join(
        chr(code) for code in range(0x11000) if not 0xD800 <= code <= 0xDFFF
    )
    (retained_chars,) = evaluate(spark, text.keep_letters, [all_chars])
    assert set(retained_chars) == set(string.ascii_letters + text.WHITE_SPACE)


@pytest.mark.parametrize("filler", ["<", " ", "<>", "1<i>"])
def test_clean_text_runs_in_linear_time_on_pathological_input(spark, filler):
    pathological_texts = [filler * 500_000, "a" + filler * 500_000 + "b"]
    start_time = time.monotonic()
    cleaned = evaluate(spark, text.clean_text, pathological_texts)
    assert evaluate(spark, text.has_letters, pathological_texts) == [False, True]
    assert [value.replace(" ", "") for value in cleaned] == ["", "ab"]
    assert time.monotonic() - start_time < 30


def test_tokenization_and_stop_word_removal_match_mllib(spark):
    texts_df = spark.createDataFrame(pa.table({"raw": awkward.TEXTS})).fillna("")
    remover = StopWordsRemover(
        inputCol="words", outputCol="terms", stopWords=awkward.STOP_WORDS
    )
    mllib_df = remover.transform(
        Tokenizer(inputCol="raw", outputCol="words").transform(texts_df)
    )
    words = text.tokenize(F.col("raw"))
    terms = TermRules(awkward.STOP_WORDS).terms(words)
    for row in mllib_df.select("words", "terms", words, terms).collect():
        assert row[:2] == row[2:]


def test_empty_tokens_can_be_dropped(spark):
    rules = TermRules(["b"], keep_empty_tokens=False)
    expected = {"a  B c": ["a", "c"], None: []}
    assert_maps(spark, lambda raw: rules.terms(text.tokenize(raw)), expected)


def test_snippet_always_ends_with_ellipsis(spark):
    assert_maps(
        spark,
        lambda raw: text.snippet(raw, 3),
        {"abcd": "abc...", "": "...", None: None},
    )


def test_date_from_epoch_uses_utc_and_returns_null_out_of_range(spark):
    expected = {
        -1: date(1969, 12, 31),
        0: date(1970, 1, 1),
        dates.MIN_EPOCH_SECONDS: date.min,
        dates.MAX_EPOCH_SECONDS: date.max,
        dates.MAX_EPOCH_SECONDS + 1: None,
        2**63 - 1: None,
    }
    assert_maps(spark, dates.date_from_epoch, expected)


def test_invalid_or_malformed_date_strings_parse_to_null(spark):
    expected = {
        "02 29, 2020": date(2020, 2, 29),
        "2020-02-29": date(2020, 2, 29),
        "02 29, 2021": None,
        "2 9, 2021": None,
        "2020-02-29 ": None,
    }
    assert_maps(spark, dates.lenient_date, expected)


def test_rounding_matches_numpy(spark):
    values = [0.0625, 0.5015, 0.1875, 2.0005, -0.0625]
    assert evaluate(spark, numbers.round_even, values) == np.round(values, 3).tolist()


def test_custom_rating_scale(spark):
    scale = RatingScale(negative_max=4, positive_min=7)
    assert_maps(
        spark, scale.is_polar, {4: True, 5: False, 6: False, 7: True, None: False}
    )
    assert_maps(spark, scale.label, {4: 0, 7: 1})


def test_probability_of_one_half_predicts_negative(spark):
    assert_maps(spark, predicted_label, {0.25: 0, 0.5: 0, 0.75: 1})
    assert_maps(spark, confidence, {0.25: 0.75, 0.5: 0.5, 0.75: 0.75})
