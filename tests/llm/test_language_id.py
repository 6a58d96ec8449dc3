import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.llm import kneser_ney, queries
from starsift.llm.language_id import LanguageIdentifier
from tests.llm.support import (
    EDGE_CASE_ROWS,
    INVALID_KEY_ROWS,
    make_documents_df,
    random_text,
    read_rows,
    write_tables,
)

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu"],
    "bb": ["sch", "ein", "ör", "ka"],
    "cc": ["жи", "ла", "но"],
}


def random_sentence(language, seed, n_words=30):
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words)
    )


def reference_ngrams(text):
    padded = "   " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return [padded[end - 4 : end] for end in range(4, len(padded) + 1)]


def reference_kneser_ney(texts):
    """Return an n-gram probability function using Chen and Goodman's interpolated Kneser-Ney."""
    counts = {4: Counter(ngram for text in texts for ngram in reference_ngrams(text))}
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram):
        if not ngram:
            return 2**-16
        order_counts = counts[len(ngram)]
        n1, n2 = (list(order_counts.values()).count(n) + 1 for n in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        context_counts = [n for g, n in order_counts.items() if g[:-1] == ngram[:-1]]
        backoff_prob = probability(ngram[1:])
        discounted = max(order_counts[ngram] - discount, 0)
        return (
            (discounted + discount * len(context_counts) * backoff_prob)
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    return probability


def fit_model(spark, scratch, texts, max_entries):
    texts_df = spark.createDataFrame(
        [(0, text.encode()) for text in texts], "corpus int, text binary"
    )
    counts_df = kneser_ney.count_ngrams(texts_df).withColumnRenamed("corpus", "model")
    entries = kneser_ney.estimate_models(counts_df, max_entries, scratch).toArrow()
    return kneser_ney.CharacterModel.of(entries)


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, random_sentence(language, n), language)
        for language in SYLLABLES
        for n in range(200)
    ]
    invalid_rows = [(1, None, "aa"), (2, "123", "no letters"), (3, "qqq www", None)]
    return LanguageIdentifier.fit(make_documents_df(spark, rows + invalid_rows))


def test_cross_entropies_match_reference(spark, scratch):
    train_texts = [random_text(1, 60), "Äpfel, ÄPFEL und 2 Birnen!"]
    test_texts = [random_text(2, 8), "äpfel?? Qu"]
    model = fit_model(spark, scratch, train_texts, 10**6)
    probability = reference_kneser_ney(train_texts)
    entropies, lengths = kneser_ney.compute_cross_entropies(
        [text.encode() for text in test_texts], [model]
    )
    for text, entropy, length in zip(test_texts, entropies[:, 0], lengths):
        bits = [-math.log2(probability(ngram)) for ngram in reference_ngrams(text)]
        assert (entropy, length) == (pytest.approx(np.mean(bits)), len(bits))


def test_pruned_model_respects_max_entries_and_sums_to_one(spark, scratch):
    model = fit_model(
        spark, scratch, [random_text(1, 500), "kala " * 300], max_entries=200
    )
    assert 0 < len(model.shares.hashes) <= 200
    context = sum(
        ord(character) << 16 * position for position, character in enumerate("kal")
    )
    ngrams = np.arange(2**16, dtype=np.uint64) << np.uint64(48) | np.uint64(context)
    (probabilities,) = kneser_ney.iter_ngram_probabilities(ngrams[1:], [model])
    assert probabilities.sum() == pytest.approx(1, abs=1e-4)


def test_identifies_unseen_texts_and_rejects_unknown_languages(spark, identifier):
    rows = [
        (n, random_sentence(lang, -n), lang)
        for lang in SYLLABLES
        for n in range(1, 101)
    ]
    unknown_rows = [(0, random_text(1, 30), "?"), (0, "完全に別の言語です", "?")]
    predictions = identifier.identify(
        make_documents_df(spark, rows + unknown_rows), keep=["lang"]
    ).collect()
    known_predictions = [row for row in predictions if row.lang != "?"]
    assert identifier.languages == list(SYLLABLES)
    assert all(
        row.language == row.lang and row.confidence > 0.9 for row in known_predictions
    )
    assert sum(row.rejected for row in known_predictions) <= 0.1 * len(
        known_predictions
    )
    assert all(
        row.rejected and row.language in SYLLABLES
        for row in predictions
        if row.lang == "?"
    )


def test_prediction_uses_full_text(spark, identifier):
    text = f"{random_sentence('aa', 0, 2_000)} {random_sentence('cc', 0, 20_000)}"
    assert (
        identifier.identify(make_documents_df(spark, [(1, text)])).first().language
        == "cc"
    )


def test_language_is_undetermined_iff_text_has_no_letters(spark, identifier):
    rows = EDGE_CASE_ROWS + INVALID_KEY_ROWS + [(1, "́ ² Ⅷ")]
    predictions = identifier.identify(
        make_documents_df(spark, rows), keep=["text"]
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert (row.language != "und") == any(map(str.isalpha, row.text or ""))
        assert 0 <= row.confidence <= 1


@pytest.mark.parametrize(
    "training, answer", [([], "und"), ([(1, "one text", "en")], "en")]
)
def test_fits_on_empty_or_single_row_training_set(spark, training, answer):
    identifier = LanguageIdentifier.fit(make_documents_df(spark, training))
    assert (
        identifier.identify(make_documents_df(spark, [(1, "word")])).first().language
        == answer
    )


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    predictions_df = queries.language_id(spark, sample_dir)
    rows = read_rows(sample_dir, "documents")
    held_out = {row.doc_id: row for row in predictions_df.filter("held_out").collect()}
    correct_by_lang = defaultdict(list)
    for doc_id, _, lang, *_ in rows:
        if doc_id in held_out:
            correct_by_lang[lang].append(held_out[doc_id].lang_pred == lang)
    assert min(map(np.mean, correct_by_lang.values())) >= 0.95

    mislabelled = [
        (n, text, "xx" if n in held_out else lang) for n, text, lang, *_ in rows
    ]
    rerun_df = queries.language_id(spark, write_tables(tmp_path, documents=mislabelled))
    for row in rerun_df.filter(F.col("held_out")).collect():
        assert row[:4] == pytest.approx(held_out[row.doc_id][:4])
