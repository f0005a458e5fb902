"""Each corpus operator as a function of ``(spark, data_dir)``, with production parameters.

``data_dir`` holds the Parquet tables ``documents``, ``benchmark`` and ``embeddings``.
"""

from pyspark.sql import DataFrame, SparkSession

from newsloom.llm.chunk_dedup import deduplicate_chunks
from newsloom.llm.corpus import TEXT
from newsloom.llm.decontamination import measure_contamination
from newsloom.llm.license_scan import scan_licenses
from newsloom.llm.neighbours import find_nearest_neighbours
from newsloom.llm.packing import pack_pieces
from newsloom.llm.quality import train_quality_model
from newsloom.llm.secret_scan import RULES, scan_secrets
from newsloom.llm.sharding import assign_shards, shard_for_key
from newsloom.llm.simhash import find_near_duplicate_groups
from newsloom.llm.suffix_dedup import remove_repeated_substrings
from newsloom.llm.tokens import Vocabulary, tokenize_into_pieces
from newsloom.sources.dataset import table_path

SEQUENCE_TOKENS = 2048
NUM_SHARDS = 24
NUM_NEIGHBOURS = 20
QUERY_ID_STRIDE = 20


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces with the word-level vocabulary and checksum their token ids."""
    vocabulary = Vocabulary.installed("word_bpe_49k.json", tokenizer_dir, by_word=True)
    pieces = tokenize_into_pieces(documents, vocabulary, SEQUENCE_TOKENS)
    return pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32", "ids")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir).select("doc_id", "text")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence, its Dice coefficient, and all licences found."""
    return scan_licenses(_read_texts(spark, data_dir)).drop("text")


def run_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen chunks from each document and report the removed spans."""
    return deduplicate_chunks(_read_texts(spark, data_dir))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match counts per rule, a digest of those matches, and all secret spans."""

    def format_spans(secrets: str) -> str:
        span_strings = (
            f"transform({secrets}, s -> concat_ws(':', s.kind, s.start, s.stop))"
        )
        return f"array_join({span_strings}, ',')"

    return scan_secrets(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{r.kind}'))) AS n_{r.kind}"
            for r in RULES
        ),
        f"sha2({format_spans('filter(secrets, s -> s.entropy IS NULL)')}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def run_sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document piece a position in a packed training sequence."""
    return pack_pieces(
        build_training_pieces(_read_texts(spark, data_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def run_simhash_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matching items."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    item_ids_expr = "array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ',')"
    return measure_contamination(_read_texts(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2({item_ids_expr}, 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def run_suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a digest of the remainder."""
    return remove_repeated_substrings(_read_texts(spark, data_dir)).selectExpr(
        "doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) AS kept_sha256"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if the shard count grew by one."""
    digests = _read_texts(spark, data_dir).selectExpr(
        "doc_id",
        f"octet_length({TEXT}) + 8L AS size",
        f"crc32(binary({TEXT})) AS text_crc32",
    )
    return assign_shards(
        digests.selectExpr("*", "'key' AS law"), NUM_SHARDS
    ).selectExpr("*", f"{shard_for_key('doc_id', NUM_SHARDS + 1)} AS grown_shard")


def run_neighbour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours of each embedding whose id is a multiple of ``QUERY_ID_STRIDE``."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(f"vec_id % {QUERY_ID_STRIDE} = 0"), vectors, NUM_NEIGHBOURS
    )


def run_quality_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the corpus and return each document's score and ``keep`` flag."""
    documents = _read_texts(spark, data_dir)
    return train_quality_model(documents).score(documents).drop("text")
