"""Restartable Structured Streaming jobs that keep stored tables up to date."""

from starsift.streaming.retraining import Retrainer
from starsift.streaming.reviews import (
    CsvLoader,
    LiveCorpus,
    MonthlyVolume,
    ProductRatings,
    RollingNegativeShare,
)
from starsift.streaming.scoring import HourlySentiment, ModelQuality, Scorer

STREAM_JOBS = (
    CsvLoader,
    MonthlyVolume,
    LiveCorpus,
    ProductRatings,
    RollingNegativeShare,
    Retrainer,
    Scorer,
    HourlySentiment,
    ModelQuality,
)
