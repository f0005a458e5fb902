"""A quality classifier that needs no hand-made labels.

Heuristic labellers vote on every document, :mod:`newsloom.llm.label_model` weighs their votes into
a probability of being good, and those probabilities train a logistic regression on hashed features.
The regression then scores by itself, and also judges texts on which the heuristics are silent.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, punctuation
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.expressions import once, text_literal
from newsloom.llm.corpus import with_document_key, unpack_rows
from newsloom.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, logistic
from newsloom.llm.linear_fit import fit_logistic
from newsloom.operators.skew import repartition_small_scan
from newsloom.session import materialize

NUM_FEATURES = 1 << 14

# Labellers abstain on fewer words, and features are damped as if a text had so many more.
MIN_WORDS = 8

_EXAMPLE_SCHEMA = (
    "text_hash BIGINT, votes ARRAY<INT>, buckets ARRAY<SMALLINT>, values ARRAY<FLOAT>"
)


@dataclass(frozen=True)
class LabellingFunction:
    """Votes by a SQL ``measure`` of ``text`` and its ``words``, and abstains between its limits."""

    name: str
    measure: str
    good_up_to: float
    bad_from: float

    def vote(self, measured: str) -> str:
        """The vote on a text whose measure has this value."""
        return (
            f"CASE WHEN {measured} >= {self.bad_from} THEN {BAD}"
            f" WHEN {measured} <= {self.good_up_to} THEN {GOOD} ELSE {ABSTAIN} END"
        )


def _matches_per_word(pattern: str) -> str:
    return f"regexp_count(text, {text_literal(pattern)}) / size(words)"


_PUNCTUATION = f"[{re.escape(punctuation)}]"
_PUNCTUATION_OR_DIGIT = f"[{re.escape(punctuation)}{digits}]"
_BIGRAM_HASHES_EXPR = "transform(words, (word, n) -> xxhash64(word, get(words, n + 1)))"

# They overlap on purpose: the label model learns from objections that coincide.
LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", _matches_per_word(r"[#$%&*|^~=<>{}\\]"), 0.1, 0.4),
    LabellingFunction(
        "punctuation_runs", _matches_per_word(_PUNCTUATION + "{2,}+"), 0.1, 0.4
    ),
    LabellingFunction(
        "odd_word_endings", _matches_per_word(r"[!?#$%&*+/<=>@^_|~](?!\S)"), 0.1, 0.3
    ),
    LabellingFunction("capitals", _matches_per_word(r"\p{Lu}{2,}+"), 0.1, 0.5),
    LabellingFunction(
        "wordless_tokens",
        _matches_per_word(rf"\s{_PUNCTUATION_OR_DIGIT}++(?!\S)"),
        0.1,
        0.3,
    ),
    LabellingFunction(
        "stutter",
        "size(filter(words, (word, n) -> word = get(words, n + 1))) / size(words)",
        0.05,
        0.3,
    ),
    LabellingFunction(
        "repeated_pairs",
        f"1 - size(array_distinct({_BIGRAM_HASHES_EXPR})) / size(words)",
        0.3,
        0.6,
    ),
    LabellingFunction(
        "few_distinct_words",
        "1 - log(size(words), size(array_distinct(words)))",
        0.2,
        0.35,
    ),
)

_NON_ASCII = bytes(range(128, 256))
_WORD_SHAPE_TABLE = bytes.maketrans(
    (ascii_uppercase + digits + ascii_lowercase).encode() + _NON_ASCII,
    b"A" * 26 + b"0" * 10 + b"a" * (26 + len(_NON_ASCII)),
)

# Repeats further back than 2 ** _REPEAT_BITS words are not noticed, so length itself is no signal.
_REPEAT_BITS = 7


def _repeat_distances(values: np.ndarray) -> np.ndarray:
    """For each value that occurred shortly before, the number of bits of that distance."""
    order = np.argsort(values, kind="stable")
    distances = np.diff(order)[np.diff(values[order]) == 0]
    return np.log2(distances[distances < 1 << _REPEAT_BITS]).astype(np.int64)


def extract_hashed_features(text: bytes) -> tuple[np.ndarray, float]:
    """The bucket of each occurrence of a feature, and the value that one occurrence adds.

    Features are the words, their shapes, such as ``Aaa,``, the last character of each shape, and
    how far back a word or a pair of words was last seen.
    """
    words = np.fromiter(map(crc32, text.split()), np.int64)
    shapes = text.translate(_WORD_SHAPE_TABLE).split()
    kinds = [
        words,
        np.fromiter(map(crc32, shapes), np.int64),
        np.array([shape[-1] for shape in shapes], np.int64),
        _repeat_distances(words),
        _repeat_distances(words[:-1] << 31 ^ words[1:]),
    ]
    buckets = [
        (values + crc32(bytes([kind]))) % NUM_FEATURES
        for kind, values in enumerate(kinds)
    ]
    return np.concatenate(buckets), 1 / (len(words) + MIN_WORDS)


@dataclass(frozen=True)
class QualityModel:
    """A linear scorer over :func:`hashed_features`, and the label model that taught it.

    Scores start from that model's prior, so a text of a few words is not rejected for want of
    evidence.
    """

    labels: LabelModel
    weights: np.ndarray

    def probability(self, text: bytes) -> float:
        """How likely a text is good; 0 if it has no words."""
        buckets, value = extract_hashed_features(text)
        if not len(buckets):
            return 0.0
        return float(
            logistic(self.labels.prior_log_odds + value * self.weights[buckets].sum())
        )

    def _scored(self, documents: DataFrame) -> DataFrame:
        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.probability(text.as_py()) for text in texts], pa.float64()
            )

        # Marked so, it is not evaluated a second time for a filter on its result.
        score = quality.asNondeterministic()(F.col("text").cast("binary"))
        return with_document_key(repartition_small_scan(documents)).select(
            "row", score.alias("score")
        )

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Each row with its ``quality``, and ``keep`` if that is at least ``threshold``.

        Null, empty and blank texts have the quality 0. Rows are scored one by one whatever their
        ids, and other columns pass through unless they are named like a result.
        """
        return unpack_rows(
            self._scored(documents), quality="score", keep=f"score >= {threshold}"
        )

    def filter(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """The rows that :meth:`score` keeps, unchanged."""
        return unpack_rows(self._scored(documents).filter(f"score >= {threshold}"))


def _apply_labelling_functions(
    texts: DataFrame, labellers: Sequence[LabellingFunction]
) -> DataFrame:
    words = once(r"regexp_extract_all(text, '\\S+', 0)")
    measures = ", ".join(f"double({labeller.measure})" for labeller in labellers)
    votes = ", ".join(
        labeller.vote(f"measures[{n}]") for n, labeller in enumerate(labellers)
    )
    measured = once(f"IF(size(words) >= {MIN_WORDS}, array({measures}), NULL)")
    return (
        texts.selectExpr("*", f"{words} AS words")
        .selectExpr("text_hash", f"{measured} AS measures")
        .selectExpr("text_hash", f"array({votes}) AS votes")
    )


def _featurize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets, values = [], []
        for text in batch["text"]:
            occurrences, value = extract_hashed_features(text.as_py())
            distinct, counts = np.unique(occurrences, return_counts=True)
            buckets.append(distinct.astype(np.int16))
            values.append((counts * value).astype(np.float32))
        yield (
            batch.drop_columns("text")
            .append_column("buckets", pa.array(buckets, pa.list_(pa.int16())))
            .append_column("values", pa.array(values, pa.list_(pa.float32())))
        )


def train_quality_model(
    documents: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    training_texts: int = 5_000,
    penalty: float = 1e-5,
) -> QualityModel:
    """Learn from ``documents`` themselves what a good one looks like.

    The labellers' accuracies are estimated from their votes on all texts. The scorer is fitted on
    the ``training_texts`` of least hash among those that got a vote. Copies of a text count once
    in both, so a flood of one text teaches nothing. If no text gets a vote, as in an empty table,
    every text that has words scores one half.
    """
    texts = with_document_key(documents).selectExpr("document.text_hash", "text")
    voted = materialize(
        _apply_labelling_functions(repartition_small_scan(texts), labellers)
        .filter(f"exists(votes, vote -> vote != {ABSTAIN})")
        .dropDuplicates(["text_hash"])
    )
    # There are at most three to the power of the number of labellers.
    patterns = sorted(voted.groupBy("votes").count().collect())
    votes = np.array([pattern["votes"] for pattern in patterns]).reshape(
        -1, len(labellers)
    )
    labels = LabelModel.fit(votes, np.array([pattern["count"] for pattern in patterns]))
    if not patterns:
        return QualityModel(labels, np.zeros(NUM_FEATURES))

    chosen = F.broadcast(voted.orderBy("text_hash").limit(training_texts))
    sample = texts.join(chosen, "text_hash").dropDuplicates(["text_hash"])
    examples = (
        sample.selectExpr("text_hash", "votes", "binary(text) AS text")
        .mapInArrow(_featurize_batches, _EXAMPLE_SCHEMA)
        .toArrow()
        .sort_by("text_hash")
    )
    sizes = pc.list_value_length(examples["buckets"]).to_numpy()
    buckets, values, cast = (
        pc.list_flatten(examples[name]).to_numpy()
        for name in ("buckets", "values", "votes")
    )
    good = labels.posterior(cast.reshape(-1, len(labellers)))
    weights = fit_logistic(
        sizes, buckets, values, good, NUM_FEATURES, labels.prior_log_odds, penalty
    )
    return QualityModel(labels, weights)
