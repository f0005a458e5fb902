"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from newsloom.llm.batches import enumerate_repeats, slice_text_batches
from newsloom.llm.corpus import TEXT
from newsloom.operators.skew import repartition_small_scan

_PIECES_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"

# Joins words so that one tokenizer call encodes many of them. Any rare single-token word works.
_WORD_SEPARATOR = "~"
_WORDS_PER_CALL = 128


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` file, which only needs to be readable on the driver.

    Set ``by_word`` if the tokenizer splits on whitespace and discards it. A text's token ids are
    then the concatenated ids of its words, and each distinct word is encoded only once per batch.
    """

    file: str
    by_word: bool = False
    end_id: int = 0

    @classmethod
    def installed(cls, name: str, folder: str | None = None, **options) -> "Vocabulary":
        """Return the vocabulary for file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
        return cls(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), **options)


class _EncodedBatch(NamedTuple):
    """Concatenated token ``ids`` for a batch of documents, with each document's end offset."""

    doc_ids: pa.Array
    ids: np.ndarray
    ends: np.ndarray


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_texts(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the token count of each."""
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False) for text in texts
    )
    encoded = [np.array(encoding.ids, np.uint32) for (encoding,) in encodings]
    return np.concatenate(encoded), np.array([len(ids) for ids in encoded])


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return a list of token ids for each word."""
    separator_ids, _ = _encode_texts(tokenizer, [_WORD_SEPARATOR])

    def encode_chunk(chunk: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, _ = _encode_texts(tokenizer, [f" {_WORD_SEPARATOR} ".join([*chunk, ""])])
        if len(separator_ids) != 1 or np.count_nonzero(ids == separator_ids) != len(
            chunk
        ):
            return _encode_texts(tokenizer, chunk)
        return (
            ids[ids != separator_ids],
            np.diff(np.flatnonzero(ids == separator_ids), prepend=-1) - 1,
        )

    chunks = (
        words.slice(offset, _WORDS_PER_CALL)
        for offset in range(0, len(words), _WORDS_PER_CALL)
    )
    encoded = [
        encode_chunk(chunk.to_numpy(zero_copy_only=False).tolist()) for chunk in chunks
    ]
    ids, counts = map(np.concatenate, zip(*encoded, strict=True))
    return pa.LargeListArray.from_arrays(np.append(0, np.cumsum(counts)), ids)


def _tokenize_by_text(
    batch: pa.RecordBatch, tokenizer: Tokenizer
) -> Iterator[_EncodedBatch]:
    for batch_slice in slice_text_batches([batch]):
        ids, counts = _encode_texts(tokenizer, batch_slice["text"].to_pylist())
        yield _EncodedBatch(batch_slice["doc_id"], ids, np.cumsum(counts))


def _tokenize_by_word(
    batch: pa.RecordBatch, tokenizer: Tokenizer
) -> Iterator[_EncodedBatch]:
    words = pc.ascii_split_whitespace(batch["text"])
    offsets = words.offsets
    words = words.flatten().dictionary_encode()
    ids_by_word = _encode_words(tokenizer, words.dictionary)
    indexed_batch = batch.append_column(
        "words", pa.ListArray.from_arrays(offsets, words.indices)
    )
    for batch_slice in slice_text_batches([indexed_batch]):
        encoded = ids_by_word.take(batch_slice["words"].flatten())
        ends = encoded.offsets.to_numpy()[
            np.cumsum(batch_slice["words"].value_lengths().to_numpy())
        ]
        yield _EncodedBatch(batch_slice["doc_id"], encoded.flatten().to_numpy(), ends)


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Tokenizer,
    vocabulary: Vocabulary,
    max_tokens: int,
) -> Iterator[pa.RecordBatch]:
    encode = _tokenize_by_word if vocabulary.by_word else _tokenize_by_text
    end_id = vocabulary.end_id
    encoded_batches = (
        encoded
        for batch in filter(len, batches)
        for encoded in encode(batch, tokenizer)
    )
    for doc_ids, ids, ends in encoded_batches:
        ids = np.insert(ids, ends, end_id).astype("<u4")
        token_counts = np.diff(ends, prepend=0) + 1
        row_idx, piece_idx = enumerate_repeats(-(-token_counts // max_tokens))
        lengths = np.minimum(token_counts[row_idx] - piece_idx * max_tokens, max_tokens)
        offsets = np.append(0, np.cumsum(lengths) * ids.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * max_tokens,
                "length": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(row_idx), buffers),
            }
        )


def tokenize_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, max_tokens: int
) -> DataFrame:
    """Tokenize each row, append the end token and split into pieces of up to ``max_tokens``.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document, its
    ``length``, and its ``ids`` as little-endian uint32 values. Null or empty text yields only the
    end token, and invalid UTF-8 is replaced with U+FFFD. Duplicate rows and rows with a null id are
    tokenized like any other row. Other columns are ignored.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Path(vocabulary.file).read_text(encoding="utf-8"))
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", f"make_valid_utf8({TEXT}) AS text"
    )
    return repartition_small_scan(texts).mapInArrow(
        lambda batches: _tokenize_batches(
            batches, _load_tokenizer(tokenizer_json.value), vocabulary, max_tokens
        ),
        _PIECES_SCHEMA,
    )
