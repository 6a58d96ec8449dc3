"""Quality-filter, deduplicate, decontaminate and BPE-encode a raw corpus.

Each stage consumes the full output of the previous one. All stages except the last preserve their
input columns, including extra ones, and empty input produces empty output. Null, duplicate and
empty values are handled as documented by each stage's operator.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import inputs
from starsift.llm.bpe import encode_documents
from starsift.llm.decontamination import drop_contaminated
from starsift.llm.line_dedup import drop_repeated_lines
from starsift.llm.near_dedup import drop_near_duplicates
from starsift.llm.quality import resample_documents
from starsift.llm.support.documents import unwrap
from starsift.session import get_session
from starsift.workspace import materialize_to_parquet


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, targeting those labelled as high quality."""
    return resample_documents(docs, inputs.read_quality_labels(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate lines and any documents left blank as a result, and update `n_chars`."""
    deduped = drop_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").alias("doc"))
    )
    is_changed = F.col("n_dropped") > 0
    return unwrap(
        deduped.filter(~is_changed | F.col("text").rlike(r"\S")),
        text=F.col("text"),
        n_chars=F.when(is_changed, F.length("text")).otherwise(F.col("doc.n_chars")),
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (5-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with a benchmark item."""
    return drop_contaminated(docs, inputs.read_benchmark(spark, sf_dir))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode documents to `doc_id`, `lang`, `source`, `n_tokens`, `token_ids` and `decoded`."""
    tokenizer = inputs.tokenizer(inputs.WORD_TOKENIZER)
    return encode_documents(
        docs, tokenizer, keep=["doc_id", "lang", "source"], round_trip=True
    )


STAGES = [
    ("quality", select_by_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared storage."""
    docs = inputs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(get_session(), args.data_dir).write.parquet(args.output)
