"""Sentiment analytics for star-rated product reviews.

An input table is a Parquet file or directory, or a table written by another command.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.text import snippet
from starsift.jobs import experiments, ingest, prepare, train
from starsift.jobs.refresh import ProductReport
from starsift.models.classifiers import DEFAULT_TRAINING, TrainingSettings
from starsift.models.sentiment import ModelRegistry
from starsift.operators.preparation import clean_corpus, label_reviews
from starsift.operators.splitting import REVIEW_KEY
from starsift.operators.terms import TermRules
from starsift.plans.catalog import QUERIES
from starsift.session import get_session
from starsift.sources import files
from starsift.sources.stored import VersionedFolder, read_stored_table, store
from starsift.streaming import (
    STREAM_JOBS,
    CsvLoader,
    HourlySentiment,
    Retrainer,
    Scorer,
)
from starsift.streaming.base import StreamJob

ParsedArgs = argparse.Namespace

_STREAM_JOBS_BY_NAME = {job.name: job for job in STREAM_JOBS}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    args.command(get_session(), args)


def _run(spark: SparkSession, args: ParsedArgs) -> None:
    """Run the end-to-end pipeline from CSV exports to reports and a published model."""
    rules = _build_term_rules(spark, args)
    settings = _build_training_settings(args, ingest.EXPORT_KEY)
    options = ingest.LoadOptions(args.by_header)
    summary = train.run_from_exports(
        spark, args.input, args.output, rules, settings, options
    )
    summary.show(vertical=True)


def _load(spark: SparkSession, args: ParsedArgs) -> None:
    """Load CSV exports into a typed review table and quarantine malformed records."""
    ingest.load_exports(
        spark, args.input, args.output, options=ingest.LoadOptions(args.by_header)
    )


def _merge(spark: SparkSession, args: ParsedArgs) -> None:
    """Upsert a change feed of new and updated reviews into the current_reviews table."""
    if args.start_from:
        ingest.seed_current_reviews(_read(spark, args.start_from), args.output)
    ingest.merge_feed(_read(spark, args.input), args.output)


def _prepare(spark: SparkSession, args: ParsedArgs) -> None:
    """Write the labelled reviews, their exploration report and the dropped reviews."""
    reviews = _read(spark, args.input)
    labelled = prepare.write_labelled(
        reviews, args.output, key=_get_key_columns(reviews)
    )
    prepare.write_exploration(labelled, args.output)
    prepare.write_dropped(reviews, args.output, key=_get_key_columns(reviews))


def _train(spark: SparkSession, args: ParsedArgs) -> None:
    """Train both classifiers on a review table, publish the best model and write its reports."""
    reviews = _read(spark, args.input)
    rules = _build_term_rules(spark, args)
    corpus = clean_corpus(label_reviews(reviews), bulk=True)
    settings = _build_training_settings(args, _get_key_columns(reviews))
    comparison = train.train_and_publish(corpus, rules, args.output, settings)
    train.write_best_model_reports(comparison, reviews, args.output)
    comparison.grades.show(vertical=True)


def _tune(spark: SparkSession, args: ParsedArgs) -> None:
    """Tune the logistic regression penalty by cross-validation and publish the refitted model."""
    reviews = _read(spark, args.input)
    rules = _build_term_rules(spark, args)
    corpus = clean_corpus(label_reviews(reviews), bulk=True)
    settings = _build_training_settings(args, _get_key_columns(reviews))
    experiments.tune_penalty(corpus, rules, args.output, settings=settings).show()


def _score(spark: SparkSession, args: ParsedArgs) -> None:
    """Predict sentiment for each row of a table with a text column and write the result."""
    model = ModelRegistry(spark, args.models or args.output).load()
    predictions = model.score(_read(spark, args.input), args.text_column, args.clean)
    store(predictions, args.output, "scored")


def _refresh(spark: SparkSession, args: ParsedArgs) -> None:
    """Score new and updated reviews from a change feed and refresh the product report."""
    report = ProductReport(
        spark, args.output, ModelRegistry(spark, args.models or args.output)
    )
    if args.start_from:
        report.start_from(_read(spark, args.start_from))
    report.refresh(_read(spark, args.input)).show()


def _ask(spark: SparkSession, args: ParsedArgs) -> None:
    """Print the predicted sentiment of texts passed on the command line."""
    texts = spark.createDataFrame([(text,) for text in args.texts], "text string")
    predictions = (
        ModelRegistry(spark, args.models).load().score(texts, "text", args.clean)
    )
    preview = predictions.select(
        snippet(F.col("text"), 200).alias("text"), "sentiment", "confidence"
    )
    preview.show(len(args.texts), truncate=False)


def _stream(spark: SparkSession, args: ParsedArgs) -> None:
    """Run a streaming job over files arriving in a directory."""
    job = _build_stream_job(spark, args)
    job.start(job.watch(args.input), args.interval).awaitTermination()


def _result(spark: SparkSession, args: ParsedArgs) -> None:
    """Print the first rows of a streaming job's current output, even while the job is running."""
    _build_stream_job(spark, args).result().show(args.rows, truncate=60)


def _query(spark: SparkSession, args: ParsedArgs) -> None:
    """Run a named query against a data directory."""
    result = QUERIES[args.name](spark, args.data_dir)
    (store(result, args.output, args.name) if args.output else result).show(truncate=60)


def _show(spark: SparkSession, args: ParsedArgs) -> None:
    """Print the first rows of a table."""
    _read(spark, args.input).show(args.rows, truncate=60)


def _obsolete(spark: SparkSession, args: ParsedArgs) -> None:
    """List a stored table's superseded directories so that a retention job can delete them."""
    for part in VersionedFolder(spark, args.input).obsolete_parts():
        print(part.path)


def _read(spark: SparkSession, path: str) -> DataFrame:
    if VersionedFolder(spark, path).live_parts():
        return read_stored_table(spark, path)
    return spark.read.parquet(path)


def _get_key_columns(reviews: DataFrame) -> Sequence[str]:
    return (
        ingest.EXPORT_KEY
        if set(ingest.EXPORT_KEY) <= set(reviews.columns)
        else REVIEW_KEY
    )


def _build_term_rules(spark: SparkSession, args: ParsedArgs) -> TermRules:
    if args.stop_words:
        stop_words = files.read_text(spark, args.stop_words).split()
    else:
        stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return TermRules(stop_words, args.vocabulary_size)


def _build_training_settings(args: ParsedArgs, key: Sequence[str]) -> TrainingSettings:
    return TrainingSettings(key, args.test_percent, args.seed, args.fit_features_on)


def _build_stream_job(spark: SparkSession, args: ParsedArgs) -> StreamJob:
    job_cls = _STREAM_JOBS_BY_NAME[args.job]
    registry = ModelRegistry(spark, args.models or args.output)
    extra_args = {
        CsvLoader: [ingest.LoadOptions(args.by_header)],
        Scorer: [registry, args.clean],
        HourlySentiment: [registry, args.clean],
        Retrainer: [registry, _build_training_settings(args, REVIEW_KEY)],
    }
    return job_cls(spark, args.output, *extra_args.get(job_cls, []))


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per handler, using shared argument definitions."""
    defaults = DEFAULT_TRAINING
    arg_specs = {
        "input": {"help": "file, folder or stored table to read"},
        "output": {"help": "folder for the stored tables and models"},
        "models": {"help": "output folder of a training"},
        "texts": {"nargs": "+"},
        "job": {"choices": list(_STREAM_JOBS_BY_NAME)},
        "name": {
            "choices": list(QUERIES),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
        "data_dir": {
            "help": "folder that holds reviews.parquet and the other input tables"
        },
        "--output": {"help": "also store the result in this folder"},
        "--models": {
            "help": "output folder of a training, if it is not the output folder"
        },
        "--start-from": {
            "help": "review table to begin with, if nothing is stored yet"
        },
        "--text-column": {"default": "request_text"},
        "--clean": {
            "action": "store_true",
            "help": "clean texts like the training text first",
        },
        "--interval": {
            "help": "keep running and look for input this often, such as '1 minute'"
        },
        "--rows": {"type": int, "default": 20},
        "--by-header": {
            "action": "store_true",
            "help": "bind CSV columns by each file's header",
        },
        "--stop-words": {
            "help": "text file of stop words; by default Spark's English list"
        },
        "--vocabulary-size": {"type": int, "default": TermRules.vocabulary_size},
        "--test-percent": {"type": int, "default": defaults.test_percent},
        "--seed": {"type": int, "default": defaults.seed},
        "--fit-features-on": {
            "choices": ["all", "train"],
            "default": defaults.fit_features_on,
        },
    }
    split_args = "--test-percent --seed --fit-features-on"
    training_args = f"--stop-words --vocabulary-size {split_args}"
    args_by_command: dict[Callable, str] = {
        _run: f"input output --by-header {training_args}",
        _load: "input output --by-header",
        _merge: "input output --start-from",
        _prepare: "input output",
        _train: f"input output {training_args}",
        _tune: f"input output {training_args}",
        _score: "input output --models --text-column --clean",
        _refresh: "input output --models --start-from",
        _ask: "models texts --clean",
        _stream: f"job input output --interval --by-header --models --clean {split_args}",
        _result: "job output --rows",
        _query: "name data_dir --output",
        _show: "input --rows",
        _obsolete: "input",
    }
    parser = argparse.ArgumentParser(prog="starsift", description=__doc__)
    parser.set_defaults(models=None, clean=False, by_header=False, **asdict(defaults))
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in args_by_command.items():
        name = command.__name__.lstrip("_")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser
