"""Byte-level BPE encoding and decoding with SentencePiece. Token ids are packed as little-endian 32-bit integers."""

from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import chain
from operator import methodcaller

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit
from pyspark.sql.types import BinaryType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from coldspot.llm.batches import (
    as_bytes,
    unflatten_bytes,
    flatten_bytes,
    iter_chunk_slices,
    split_batches_by_size,
)
from coldspot.llm.corpus import pack_row, unpack_row, text_or_empty
from coldspot.llm.stages import repartition_if_small
from coldspot.llm.vocabulary import Vocabulary, piece_to_bytes, to_letters
from coldspot.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# The published pre-tokenization regex for these vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_TYPE = np.dtype("<u4")

# Larger batches have a smaller fraction of distinct words to encode. This size needs about 250 MB of memory.
ENCODE_BATCH_BYTES = 16 << 20
_SPLIT_BATCH_WORDS = 4096
_MERGE_BATCH_BYTES = 1 << 15


def encode_documents(
    docs_df: DataFrame, vocabulary: Vocabulary, *, decode: bool = False
) -> DataFrame:
    """Replace ``text`` with packed ``token_ids`` and ``n_tokens``. Text is never parsed as a special token.

    If ``decode`` is set, the same task also decodes the ids into a binary ``decoded`` column for round-trip checks.
    Each row is encoded in full and independently, including duplicates, and null text produces no tokens. Other
    columns pass through unless their names collide with an output column. Empty input produces empty output.
    """
    texts_df = repartition_if_small(
        _pack_other_columns(docs_df, "text", text_or_empty()), "row"
    )
    output_cols = {
        name: col(name)
        for name in (("token_ids", "decoded") if decode else ("token_ids",))
    }
    encoded_df = texts_df.mapInArrow(
        partial(_encode_batches, vocabulary, decode),
        _build_output_schema(texts_df, *output_cols),
    )
    return unpack_row(
        encoded_df,
        **output_cols,
        n_tokens=(length("token_ids") / ID_TYPE.itemsize).cast("long")
    ).drop("text")


def decode_documents(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``token_ids`` with a binary ``decoded`` column. Null decodes to empty bytes; an unknown id raises."""
    ids_df = _pack_other_columns(df, "token_ids", col("token_ids"))
    decoded_df = ids_df.mapInArrow(
        partial(_decode_batches, vocabulary), _build_output_schema(ids_df, "decoded")
    )
    return unpack_row(decoded_df, decoded=col("decoded")).drop("token_ids")


class Codec:
    """Per-task BPE encoder and decoder for Arrow text columns."""

    def __init__(self, vocabulary: Vocabulary):
        self._size = vocabulary.size
        self._model = SentencePieceProcessor(model_proto=vocabulary.model)
        self._split = regex.compile(SPLIT_PATTERN).findall

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts, splitting each distinct word and merging each distinct pre-token only once."""
        encode_words = partial(
            _map_distinct_parts, find_cuts=self._pre_token_cuts, convert=self._merge
        )
        return _map_distinct_parts(texts, _find_word_boundaries, encode_words).cast(
            pa.binary()
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        ids, offsets = flatten_bytes(token_ids)
        data, token_offsets = flatten_bytes(self._tokens.take(ids.view(ID_TYPE)))
        return unflatten_bytes(data, token_offsets[offsets // ID_TYPE.itemsize]).cast(
            pa.binary()
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        pieces = self._model.id_to_piece(list(range(self._size)))
        return pa.array([piece_to_bytes(piece) for piece in pieces], pa.large_binary())

    def _pre_token_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return pre-token offsets. Words share a regex call wherever the pattern would split between them anyway."""
        batch_offsets = np.union1d(
            offsets[~_word_start_mask(data, offsets)[offsets]],
            offsets[::_SPLIT_BATCH_WORDS],
        )
        texts = (
            part.decode(errors="surrogateescape")
            for part in as_bytes(unflatten_bytes(data, batch_offsets))
        )
        matches = chain.from_iterable(map(self._split, texts))
        pre_tokens = map(methodcaller("encode", "utf-8", "surrogateescape"), matches)
        return np.r_[0, np.cumsum(np.fromiter(map(len, pre_tokens), np.int64))]

    def _merge(self, pre_tokens: pa.Array) -> pa.Array:
        ids, counts = [np.zeros(0, ID_TYPE)], [0]
        for chunk in iter_chunk_slices(pre_tokens, _MERGE_BATCH_BYTES):
            encoded = self._model.encode(
                list(map(to_letters, as_bytes(pre_tokens[chunk]))), num_threads=1
            )
            ids.append(np.fromiter(chain.from_iterable(encoded), ID_TYPE))
            counts += map(len, encoded)
        return unflatten_bytes(
            np.concatenate(ids).view(np.uint8), np.cumsum(counts) * ID_TYPE.itemsize
        )


def _map_distinct_parts(
    values: pa.Array, find_cuts: Callable, convert: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Split values into parts, convert each distinct part once, and concatenate the results for each value."""
    data, offsets = flatten_bytes(values)
    split_offsets = find_cuts(data, offsets)
    parts = unflatten_bytes(data, split_offsets).dictionary_encode()
    converted, part_offsets = flatten_bytes(
        convert(parts.dictionary).take(parts.indices)
    )
    return unflatten_bytes(
        converted, part_offsets[np.searchsorted(split_offsets, offsets)]
    )


def _word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask over all byte offsets, including the end, marking spaces next to a visible ASCII character.

    The split pattern always starts a match at such a space, so splitting there does not change the matches.
    A value's trailing space is not considered adjacent to the first character of the next value.
    """
    visible = np.append((data > 0x20) & (data < 0x7F), False)
    after_visible = np.roll(visible, 1)[:-1]
    visible[offsets] = False
    return np.append((data == 0x20) & (after_visible | visible[1:]), False)


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_boundary = _word_start_mask(data, offsets)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _pack_other_columns(df: DataFrame, col_name: str, value: Column) -> DataFrame:
    """Like ``pack_row``, but blank the large column ``col_name`` in the struct so it is serialized only once."""
    return pack_row(df, **{col_name: value}).withColumn(
        "row", col("row").withField(col_name, lit(""))
    )


def _build_output_schema(df: DataFrame, *output_cols: str) -> StructType:
    return StructType(
        [df.schema["row"], *(StructField(name, BinaryType()) for name in output_cols)]
    )


def _encode_batches(
    vocabulary: Vocabulary, decode: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = Codec(vocabulary)
    for batch in split_batches_by_size(batches, "text", ENCODE_BATCH_BYTES):
        encoded = batch.append_column(
            "token_ids", codec.encode(batch["text"])
        ).drop_columns("text")
        yield (
            encoded.append_column("decoded", codec.decode(encoded["token_ids"]))
            if decode
            else encoded
        )


def _decode_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = Codec(vocabulary)
    for batch in split_batches_by_size(batches, "token_ids"):
        yield batch.append_column(
            "decoded", codec.decode(batch["token_ids"])
        ).drop_columns("token_ids")
