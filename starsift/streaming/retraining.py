"""Retrain on the review feed, promoting a new model only if it outperforms the incumbent."""

import logging
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.functions.rows import create_literal_df
from starsift.jobs import ingest
from starsift.models.classifiers import DEFAULT_TRAINING, TrainingSettings
from starsift.models.dataset import select_training_columns
from starsift.models.selection import compare_classifiers, split_and_featurise
from starsift.models.sentiment import ModelRegistry, SentimentModel
from starsift.operators import evaluation, preparation, revisions
from starsift.sources import schemas
from starsift.sources.stored import StoredTable
from starsift.streaming.base import StreamJob
from starsift.workspace import Scratch

log = logging.getLogger(__name__)


class Retrainer(StreamJob):
    """Upserts each feed batch into `current_reviews` and trains a challenger on the full table.

    The challenger reuses the incumbent's term rules and penalty. Both are evaluated on reviews that
    neither was trained on, in any version or under any ID, regardless of how the incumbent was
    built. The challenger is promoted if it improves the holdout AUC by more than `min_gain`.
    Batches that change no reviews skip training. Every decision is recorded in `promotions`.
    """

    name = "promotions"
    input_schema = schemas.REVIEW_FEED
    result_schema = (
        "batch_no int, n_changed long, n_documents long, n_test long, incumbent_version int, "
        "incumbent_auc double, challenger string, challenger_auc double, promoted boolean, "
        "model_version int"
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        models: ModelRegistry,
        settings: TrainingSettings = DEFAULT_TRAINING,
        min_gain: float = 0.0,
    ):
        super().__init__(spark, output)
        self.models = models
        self.settings = settings
        self.min_gain = min_gain
        self.reviews = ingest.current_reviews(spark, output)
        self.decisions = StoredTable(spark, output, self.name)

    def write(self, batch: DataFrame, version: int) -> None:
        incumbent_version, incumbent = self.models.in_service()
        incoming = batch.select(*ingest.VERSION_COLUMNS)
        existing = (
            self.reviews.read() if self.reviews.live_parts() else incoming.limit(0)
        )
        with Scratch(self.spark, "retraining") as scratch:
            changes = scratch.store(revisions.get_effective_changes(existing, incoming))
            decision = {"n_changed": changes.count(), "promoted": False}
            if decision["n_changed"]:
                merged = revisions.apply_changes(existing, changes)
                challenger, outcome = self._challenge(incumbent, merged, scratch)
                decision |= outcome
            # This write order ensures that a replay after a crash finds the same changes and keeps
            # the first decision. A replay after a promotion only retrains an equivalent model.
            self._record(decision, version, incumbent_version)
            if decision["promoted"]:
                log.info("Promoted version %d", self.models.publish(challenger))
            if decision["n_changed"]:
                self.reviews.append(changes)

    def read(self) -> DataFrame:
        return self.decisions.read()

    def _challenge(
        self, incumbent: SentimentModel, reviews: DataFrame, scratch: Scratch
    ) -> tuple[SentimentModel, dict[str, Any]]:
        settings = replace(self.settings, penalty=incumbent.settings.penalty)
        documents = preparation.clean_corpus(
            preparation.label_reviews(reviews), bulk=True
        )
        corpus = scratch.store(select_training_columns(documents, settings.key))
        data = split_and_featurise(corpus, incumbent.features.rules, settings)
        challenger = compare_classifiers(data, settings).winner
        holdout = scratch.store(incumbent.unseen(challenger.unseen(corpus)))

        def compute_auc(model: SentimentModel) -> float | None:
            scored = model.score(holdout, "cleaned_text")
            predictions = scratch.store(
                scored.select("sentiment_label", "prediction", "margin")
            )
            metrics = evaluation.evaluate_predictions(
                predictions, by=(), rank_by="margin"
            ).collect()
            return metrics[0].auc if metrics else None

        incumbent_auc = compute_auc(incumbent)
        challenger_auc = compute_auc(challenger)
        return challenger, {
            "n_documents": data.n_documents,
            "n_test": holdout.count(),
            "incumbent_auc": incumbent_auc,
            "challenger": challenger.name,
            "challenger_auc": challenger_auc,
            "promoted": challenger_auc is not None
            and challenger_auc > incumbent_auc + self.min_gain,
        }

    def _record(
        self, decision: dict[str, Any], version: int, incumbent_version: int
    ) -> None:
        values = decision | {
            "batch_no": version,
            "incumbent_version": incumbent_version,
            "model_version": incumbent_version + decision["promoted"],
        }
        schema = StructType.fromDDL(self.result_schema)
        row = {
            field.name: F.lit(values.get(field.name)).cast(field.dataType)
            for field in schema
        }
        self.decisions.append(create_literal_df(self.spark, [row]), version)
