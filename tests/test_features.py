import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, CountVectorizer, StopWordsRemover, Tokenizer

from starsift.jobs import prepare
from starsift.models import term_reports
from starsift.models.features import TfidfFeatures
from starsift.operators.terms import TermRules
from starsift.plans import inputs
from tests.support import make_corpus, make_review


def make_corpus_from_texts(spark, *texts):
    return make_corpus(
        spark, [make_review(n, summary="1", review_text=t) for n, t in enumerate(texts)]
    )


def weights_by_term(vectors, terms):
    return {
        (row.review_id, terms[index]): value
        for row in vectors.select("review_id", "features").collect()
        for index, value in zip(row.features.indices, row.features.values)
    }


def test_tfidf_vectors_match_mllib_pipeline(spark, small_dir):
    corpus, rules = inputs.load_corpus_and_rules(spark, small_dir)
    mllib_model = Pipeline(
        stages=[
            Tokenizer(inputCol="cleaned_text", outputCol="tokens"),
            StopWordsRemover(inputCol="tokens", outputCol="terms"),
            CountVectorizer(
                inputCol="terms", outputCol="counts", minDF=rules.min_doc_freq
            ),
            IDF(inputCol="counts", outputCol="features"),
        ]
    ).fit(corpus)
    features = TfidfFeatures.fit(corpus, rules)
    actual = weights_by_term(
        features.transform(corpus), features.vocabulary["term"].to_pylist()
    )
    expected = weights_by_term(
        mllib_model.transform(corpus), mllib_model.stages[2].vocabulary
    )
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_capped_vocabulary_breaks_ties_by_term(spark, n_partitions):
    corpus = make_corpus_from_texts(
        spark, "d c b a z z once once once once", "a b c d z"
    )
    features = TfidfFeatures.fit(
        corpus.repartition(n_partitions), TermRules([], vocabulary_size=3)
    )
    assert features.vocabulary["term"].to_pylist() == ["z", "a", "b"]


def test_reloaded_features_give_same_vectors_and_zeros_for_out_of_vocabulary_text(
    spark, tmp_path
):
    corpus = make_corpus_from_texts(
        spark, "good  good book", "bad  book", "the", "unheard"
    )
    fitted = prepare.fit_features(corpus, TermRules(["THE"]), tmp_path)
    loaded = prepare.load_features(spark, tmp_path)
    assert loaded.rules == fitted.rules
    stored = prepare.write_vectors(corpus, loaded, tmp_path).select(
        "review_id", "features"
    )
    vectors = dict(stored.collect())
    assert vectors == dict(
        fitted.transform(corpus).select("review_id", "features").collect()
    )
    assert [vectors[n].numNonzeros() for n in range(4)] == [2, 2, 0, 0]


@pytest.mark.parametrize(
    "texts, terms", [(["a  b", "c  d"], [""]), (["a  b", "c d"], [])]
)
def test_vocabulary_can_be_empty_or_contain_only_empty_term(spark, texts, terms):
    corpus = make_corpus_from_texts(spark, *texts)
    features = TfidfFeatures.fit(corpus, TermRules([]))
    assert features.vocabulary["term"].to_pylist() == terms
    for row in term_reports.bag_of_words(corpus, features).collect():
        assert (row.n_features, row.term_counts) == (len(terms), [1] * len(terms))
