"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns, including any extra ones. Empty input
produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.decontamination import drop_contaminated
from newsloom.llm.packing import pack_pieces
from newsloom.llm.quality import train_quality_model
from newsloom.llm.queries import SEQUENCE_TOKENS, read_corpus, build_training_pieces
from newsloom.llm.secret_scan import scan_secrets
from newsloom.llm.simhash import drop_near_duplicates
from newsloom.session import new_scratch_path

REDACTED = "[REDACTED]"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on them, and drop null or blank texts."""
    return train_quality_model(docs).filter(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and exact or near-duplicate texts, keeping each group's lowest id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    redacted = scan_secrets(docs, redact_with=REDACTED)
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document piece with its position in a packed sequence and its token ``ids``."""
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS).selectExpr(
        "* EXCEPT (ids)", "ids"
    )


PIPELINE_STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in shared scratch storage."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_corpus(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
