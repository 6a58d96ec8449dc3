"""TF-IDF features that are fitted once, persisted, and applied to any text without a shuffle."""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from starsift.functions import batch_text
from starsift.functions.text import split_words
from starsift.operators import bags, terms
from starsift.operators.joins import Lookup
from starsift.operators.terms import TermRules
from starsift.sources import files

# MLlib requires at least one feature. Terms never contain tabs, so this placeholder never matches.
_STAND_IN_TERM = "\t"


@dataclass(frozen=True)
class TfidfFeatures:
    """A fitted vocabulary and its IDF weights, with one row per term sorted by `term_index`.

    MLlib's estimators need two extra passes over the corpus, and their tie-breaking between equally
    frequent terms depends on partitioning, so we fit in SQL and use only MLlib's model classes.
    """

    spark: SparkSession
    rules: TermRules
    vocabulary: pa.Table

    @classmethod
    def fit(cls, corpus: DataFrame, rules: TermRules) -> "TfidfFeatures":
        """Fit on the `cleaned_text` column of a corpus in a single pass."""
        term_stats = terms.batch_term_statistics(
            corpus, rules, words=F.col("cleaned_text")
        )
        return cls.of(terms.build_merged_vocabulary(term_stats, rules), rules)

    @classmethod
    def of(cls, vocabulary: DataFrame, rules: TermRules) -> "TfidfFeatures":
        """Build features by collecting a vocabulary of at most `rules.vocabulary_size` rows."""
        return cls(
            vocabulary.sparkSession, rules, vocabulary.toArrow().sort_by("term_index")
        )

    @classmethod
    def covering(cls, models: Sequence["TfidfFeatures"]) -> "TfidfFeatures":
        """Build raw count features over the union of the vocabularies, as input to `reweigh`."""
        all_terms = (
            term for model in models for term in model.vocabulary["term"].to_pylist()
        )
        # First-seen order keeps vector entries nearly sorted for each input vocabulary.
        unique_terms = list(dict.fromkeys(all_terms))
        columns = {
            "term": pa.array(unique_terms, pa.string()),
            "term_index": np.arange(len(unique_terms), dtype=np.int32),
            "idf": np.ones(len(unique_terms)),
        }
        return cls(models[0].spark, models[0].rules, pa.table(columns))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TfidfFeatures":
        """Load features written by `save`."""
        rules = TermRules(
            **json.loads(files.read_text(spark, files.join(folder, "rules.json")))
        )
        vocabulary = spark.read.parquet(
            files.escape_glob(files.join(folder, "vocabulary"))
        )
        return cls.of(vocabulary, rules)

    def save(self, folder: str) -> None:
        """Write the vocabulary as Parquet and the rules as JSON to a new folder."""
        self.table().coalesce(1).write.parquet(files.join(folder, "vocabulary"))
        rules_json = json.dumps(asdict(self.rules))
        files.write_text(self.spark, files.join(folder, "rules.json"), rules_json)

    @property
    def n_terms(self) -> int:
        return self.vocabulary.num_rows

    def table(self, **extra_columns) -> DataFrame:
        """Return the vocabulary as a DataFrame, adding a column for each per-term array given."""
        vocabulary = self.vocabulary
        for name, values in extra_columns.items():
            vocabulary = vocabulary.append_column(
                name, pa.array(values[: self.n_terms], pa.float64())
            )
        return self.spark.createDataFrame(vocabulary)

    def transform(self, rows: DataFrame, words: Column | None = None) -> DataFrame:
        """Add `words`, sparse in-vocabulary `term_counts`, and TF-IDF `features`.

        `words` is an array column that defaults to the tokens of `cleaned_text`. Stop word removal
        is unnecessary because the vocabulary contains no stop words.
        """
        words = split_words() if words is None else words
        return self._vectorizer.transform(rows.withColumn("words", words))

    def transform_batches(
        self,
        rows: DataFrame,
        keep: Sequence[Column | str],
        words: Column | None = None,
        clean: bool = False,
    ) -> DataFrame:
        """Return the `keep` columns and the same `features` as `transform`, more cheaply at scale.

        `words` may also be a cleaned text column, which is tokenised on the executors. If `clean`
        is set, it must be non-null raw text, which the executors clean first.
        """
        documents = rows.select(
            *keep, (split_words() if words is None else words).alias("words")
        )
        compute_tfidf = partial(
            bags.weigh,
            terms=self.vocabulary["term"].combine_chunks(),
            idf=self.vocabulary["idf"].to_numpy(),
            vector=to_arrow_type(VectorUDT.sqlType()),
            clean=batch_text.clean if clean else None,
        )
        schema = StructType(
            [*documents.schema[:-1], StructField("features", VectorUDT())]
        )
        return documents.mapInArrow(compute_tfidf, schema)

    def reweigh(self, rows: DataFrame, source: "TfidfFeatures") -> DataFrame:
        """Convert count `features` from `source` to this model's TF-IDF without rereading text."""
        index_map = pc.index_in(
            source.vocabulary["term"], self.vocabulary["term"].combine_chunks()
        )
        index_map = index_map.fill_null(-1).to_numpy()
        idf = self.vocabulary["idf"].to_numpy()
        size = max(self.n_terms, 1)
        features_index = rows.columns.index("features")

        def remap_vectors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vector_types, _, indices, counts = batch[features_index].flatten()
                row_ids = np.repeat(
                    np.arange(len(batch)), indices.value_lengths().to_numpy()
                )
                term_ids = index_map[indices.flatten().to_numpy()]
                matched = np.flatnonzero(term_ids >= 0)
                matched = matched[
                    np.argsort(
                        row_ids[matched] * size + term_ids[matched], kind="stable"
                    )
                ]
                offsets = np.searchsorted(
                    row_ids[matched], np.arange(len(batch) + 1)
                ).astype(np.int32)
                values = counts.flatten().to_numpy()[matched] * idf[term_ids[matched]]
                features_field = batch.schema.field(features_index)
                child_arrays = [
                    vector_types,
                    pa.array(np.full(len(batch), size, np.int32)),
                    pa.ListArray.from_arrays(offsets, term_ids[matched], indices.type),
                    pa.ListArray.from_arrays(offsets, values, counts.type),
                ]
                vectors = pa.StructArray.from_arrays(
                    child_arrays, fields=list(features_field.type)
                )
                yield batch.set_column(features_index, features_field, vectors)

        # Clear the column metadata, which still records the old vector size.
        return rows.mapInArrow(remap_vectors, rows.withMetadata("features", {}).schema)

    def name_terms(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Join `term` and the given vocabulary columns to distinct rows on `term_index`."""
        vocabulary_df = self.table().select("term_index", "term", *columns)
        return Lookup(vocabulary_df, self.vocabulary.nbytes).join_to(rows, "term_index")

    @cached_property
    def _vectorizer(self) -> PipelineModel:
        vocab_terms = self.vocabulary["term"].to_pylist() or [_STAND_IN_TERM]
        idf = Vectors.dense(self.vocabulary["idf"].to_pylist() or [0.0])
        # Send all terms in one JVM call; `CountVectorizerModel.from_vocabulary` makes one per term.
        jvm = self.spark._jvm
        java_terms = jvm.java.util.regex.Pattern.compile(" ").split(
            " ".join(vocab_terms), -1
        )
        java_model = jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms)
        tf_stage = (
            CountVectorizerModel(java_model)
            .setInputCol("words")
            .setOutputCol("term_counts")
        )
        idf_stage = ElementwiseProduct(
            scalingVec=idf, inputCol="term_counts", outputCol="features"
        )
        return PipelineModel([tf_stage, idf_stage])
