"""Language identification by selecting the character model with the lowest cross-entropy."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from itertools import count

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm import kneser_ney
from starsift.llm.kneser_ney import CharacterModel
from starsift.llm.support.documents import text_bytes
from starsift.llm.support.workers import Columns, map_texts
from starsift.workspace import Scratch

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
# Caps the hash arrays at 64 MB, split evenly across languages.
MAX_MODEL_ENTRIES = 2_000_000
# One of these folds is held out from training for calibration.
CALIBRATION_FOLDS = 10
# Cross-entropy rejection is disabled when there are fewer calibration texts than this.
MIN_CALIBRATION_TEXTS = 20

# Above roughly this many symbols, cross-entropy varies more with topic than with sampling noise.
_STABLE_TEXT_LENGTH = 200
_SCORE_SCHEMA = (
    "best int, entropy double, spread double, lead_band int, posterior double"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one character model per language, calibrated on held-out texts.

    `hits` maps each bucket of the top language's margin to its correct and total prediction counts.
    `max_excess` limits how far a text's cross-entropy may exceed its language's mean in
    `usual_entropies`, normalized by a scale that decreases with text length.
    """

    languages: Sequence[str]
    models: Sequence[CharacterModel]
    hits: dict[int, tuple[int, int]] = field(default_factory=dict)
    usual_entropies: dict[str, float] = field(default_factory=dict)
    max_excess: float = np.inf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        rejection_rate: float = 0.01,
        max_entries: int = MAX_MODEL_ENTRIES,
    ) -> "LanguageIdentifier":
        """Train on the full `text` of every row that has a `lang` and at least one letter.

        The final models use all of these rows. A second set is trained with 10% of the texts held
        out. Its predictions on the holdout calibrate the confidence and the threshold that rejects
        about `rejection_rate` of correctly classified texts. Duplicate texts share a split.
        """
        labelled = docs.select(F.col("lang").cast("string"), text_bytes()).filter(
            "lang IS NOT NULL"
        )
        labels = sorted(
            lang for (lang,) in labelled[["lang"]].distinct().take(MAX_LANGUAGES + 1)
        )
        if len(labels) > MAX_LANGUAGES:
            raise ValueError(f"At most {MAX_LANGUAGES:,} languages can be told apart")
        if not labels:
            return cls([], [])
        is_holdout = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0
        # Model 2n is trained on all texts of language n; model 2n + 1 excludes the holdout.
        corpus = 2 * _language_index(labels) + (~is_holdout).cast("int")
        model_ids = F.explode(
            F.sequence(F.col("corpus") - F.col("corpus") % 2, "corpus")
        )
        with Scratch(docs.sparkSession, "language-id") as scratch:
            frequencies = scratch.store(
                kneser_ney.count_ngrams(labelled.withColumn("corpus", corpus))
                .withColumn("model", model_ids)
                .groupBy("model", "gram")
                .agg(F.sum("frequency").alias("frequency"))
            )
            entry_limit = max_entries // len(labels)
            entries = kneser_ney.estimate_models(
                frequencies, entry_limit, scratch
            ).toArrow()

        def build_identifier(first_model_id: int) -> "LanguageIdentifier":
            tables = (
                entries.filter(pc.field("model") == n) for n in count(first_model_id, 2)
            )
            trained = {
                label: table for label, table in zip(labels, tables) if len(table)
            }
            return cls(list(trained), list(map(CharacterModel.of, trained.values())))

        holdout = labelled.filter(is_holdout)
        return build_identifier(0)._calibrated(
            build_identifier(1), holdout, rejection_rate
        )

    def identify(
        self,
        docs: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        min_confidence: float = 0.6,
    ) -> DataFrame:
        """Return each row's `keep` columns and a prediction based only on its full `text`.

        `language` is the one with the lowest `cross_entropy`, in bits per symbol, with ties broken
        alphabetically. `confidence` is the calibration accuracy at a similar margin. `rejected`
        flags low-confidence predictions and texts that are outliers even for their best language.
        If a text has no letters or no models were trained, the result is a rejected `und` with
        confidence 0 and null cross-entropy. Requires no shuffle.
        """
        broadcast = docs.sparkSession.sparkContext.broadcast(self)

        def predict_batch(texts: list[bytes]) -> Columns:
            scores = zip(*broadcast.value._measure(texts))
            return list(
                zip(*(broadcast.value._verdict(*row, min_confidence) for row in scores))
            )

        schema = (
            "language string, confidence double, cross_entropy double, rejected boolean"
        )
        return map_texts(docs, predict_batch, schema, keep)

    def _measure(self, texts: list[bytes]) -> Columns:
        """Compute the `_SCORE_SCHEMA` columns; `best` is -1 for texts that cannot be scored."""
        entropies, lengths = kneser_ney.compute_cross_entropies(texts, self.models)
        if not self.models:
            entropies = np.zeros((len(texts), 1))
            lengths = np.zeros_like(lengths)
        min_entropies = entropies.min(axis=1)
        delta_bits = np.sort(
            (entropies - min_entropies[:, None]) * lengths[:, None], axis=1
        )
        margin = delta_bits[:, :2].max(axis=1)
        return (
            np.where(lengths > 0, entropies.argmin(axis=1), -1),
            min_entropies,
            np.sqrt(1 / np.maximum(lengths, 1) + 1 / _STABLE_TEXT_LENGTH),
            np.log2(1 + margin).astype(int),
            1 / np.exp2(-delta_bits).sum(axis=1),
        )

    def _verdict(
        self, best, entropy, spread, margin_bucket, posterior, min_confidence
    ) -> tuple:
        if best < 0:
            return UNDETERMINED, 0.0, None, True
        # Smooth the accuracy by treating the model posterior as one extra calibration sample.
        n_correct, n_predictions = self.hits.get(margin_bucket, (0, 0))
        confidence = (n_correct + posterior) / (n_predictions + 1)
        excess = (
            entropy - self.usual_entropies.get(self.languages[best], np.inf)
        ) / spread
        rejected = confidence < min_confidence or excess > self.max_excess
        return self.languages[best], confidence, entropy, bool(rejected)

    def _calibrated(
        self, surrogate: "LanguageIdentifier", holdout: DataFrame, rejection_rate: float
    ) -> "LanguageIdentifier":
        """Return a copy calibrated on the predictions of `surrogate` for its labelled holdout."""
        broadcast = holdout.sparkSession.sparkContext.broadcast(surrogate)
        scores = map_texts(
            holdout, lambda t: broadcast.value._measure(t), _SCORE_SCHEMA, keep=["lang"]
        )
        is_correct = F.col("best") == _language_index(surrogate.languages)
        with Scratch(holdout.sparkSession, "language-id") as scratch:
            predictions = scratch.store(scores.filter(F.col("best") >= 0))
            buckets = (
                predictions.groupBy("lead_band")
                .agg(F.count_if(is_correct), F.count("*"))
                .collect()
            )
            mean_by_lang = dict(
                predictions.filter(is_correct).groupBy("lang").avg("entropy").collect()
            )
            means = F.lit(
                [mean_by_lang.get(lang, 0.0) for lang in surrogate.languages]
            ).cast("array<double>")
            # Round to reduce cardinality, which keeps the exact percentile cheap.
            excess = F.round(
                (F.col("entropy") - means[F.col("best")]) / F.col("spread"), 1
            )
            threshold = F.when(
                F.count("*") >= MIN_CALIBRATION_TEXTS,
                F.percentile(excess, 1 - rejection_rate),
            )
            max_excess = (
                predictions.filter(is_correct)
                .agg(threshold.otherwise(np.inf))
                .first()[0]
            )
        broadcast.unpersist()
        hits = {bucket: (n_correct, n) for bucket, n_correct, n in buckets}
        return replace(
            self, hits=hits, usual_entropies=mean_by_lang, max_excess=max_excess
        )


def _language_index(languages: Sequence[str]) -> Column:
    """Return the zero-based index of a row's `lang` in `languages`, or -1 if it is missing."""
    names = F.lit(list(languages)).cast("array<string>")
    return (F.array_position(names, F.col("lang")) - 1).cast("int")
