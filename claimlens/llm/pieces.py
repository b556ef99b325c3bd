"""Map-side SentencePiece encoding and decoding.

Each task concatenates the distinct words of a batch, segments them in one ``Lattice`` pass and maps
the ids back to each word occurrence. Only the normalizer of the SentencePiece library is used.
"""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor

from claimlens.llm.columns import sanitize_text
from claimlens.llm.piece_lattice import NO_PIECE, Lattice
from claimlens.llm.piece_model import (
    BYTE,
    NORMAL,
    UNKNOWN,
    WORD_BOUNDARY_MARKER,
    PieceModel,
)
from claimlens.llm.workers import (
    decode_code_points,
    strings_from_buffers,
    make_chunked_udf,
    get_string_buffers,
    value_offsets,
)
from claimlens.operators.joins import unique_column_name

_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each full ``text`` and add the ``piece_ids`` and ``round_trips`` columns.

    No BOS or EOS id is added. A null or empty text has no ids and round-trips. Duplicate rows are
    encoded independently. A text does not round-trip if normalization changes it, or if it contains
    an out-of-vocabulary character or a literal word boundary marker.
    """
    spark = docs.sparkSession
    model = PieceModel.read(model_path)
    codec = spark.sparkContext.broadcast((PieceEncoder(model), PieceDecoder(model)))

    def encode_batch(texts: pa.Array) -> pa.Array:
        encoder, decoder = codec.value
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(decoder.decode(ids), texts)], ["a", "b"]
        )

    temp_col = unique_column_name(docs, "encoded")
    encoded = make_chunked_udf(spark, encode_batch, "a array<int>, b boolean")(
        sanitize_text()
    )
    output_cols = {"piece_ids": col(temp_col)["a"], "round_trips": col(temp_col)["b"]}
    return docs.withColumn(temp_col, encoded).withColumns(output_cols).drop(temp_col)


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Add a ``text`` column decoded from ``piece_ids``.

    Null and empty lists decode to an empty string. Control ids are dropped, null or out-of-range
    ids decode as the unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    spark = df.sparkSession
    decoder = spark.sparkContext.broadcast(PieceDecoder(PieceModel.read(model_path)))
    decode_udf = make_chunked_udf(
        spark, lambda ids: decoder.value.decode(ids), "string"
    )
    return df.withColumn(
        "text", decode_udf(coalesce("piece_ids", array().cast("array<int>")))
    )


class PieceEncoder:
    """Encodes batches of texts into piece ids."""

    def __init__(self, model: PieceModel):
        self._serialized = model.serialized
        self._lattice = Lattice(model)
        self._unknown_id = model.kinds.index(UNKNOWN)
        self._byte_ids = np.array(
            sorted(model.ids_of_kind(BYTE).values(), key=model.surface)
        )
        self._pieces_span_words = any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in model.ids_of_kind(NORMAL)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the piece ids of each text."""
        normalized = map(self._normalizer.normalize, texts.to_pylist())
        data, offsets = get_string_buffers(pa.array(normalized, pa.string()))
        word_offsets = self._word_cuts(data, offsets)
        words = strings_from_buffers(data, word_offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        list_offsets = value_offsets(encoded)[np.searchsorted(word_offsets, offsets)]
        return pa.ListArray.from_arrays(list_offsets.astype(np.int32), encoded.values)

    def _word_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return split offsets: text boundaries and, if no piece spans words, marker run starts."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._pieces_span_words:
            first, second, third = WORD_BOUNDARY_MARKER.encode()
            is_boundary[:-3] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[3:] &= ~is_boundary[:-3]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = get_string_buffers(words)
        code_points = decode_code_points(np.insert(data, offsets[1:], 0))
        ends, ids = self._lattice.segment(code_points)
        separators = np.searchsorted(
            ends, np.cumsum(pc.utf8_length(words).to_numpy() + 1)
        )
        is_unknown = ids == NO_PIECE
        repeats = np.ones(len(ids), np.int32)
        is_unknown[separators], repeats[separators] = False, 0
        if len(self._byte_ids):
            unknown = code_points[ends[is_unknown] - 1]
            repeats[is_unknown] = np.searchsorted(
                [0, 0x80, 0x800, 0x10000], unknown, "right"
            )
            fallback_ids = self._byte_ids[
                np.frombuffer(str(unknown, "utf-32-le").encode(), np.uint8)
            ]
        else:
            repeats[1:][is_unknown[1:] & is_unknown[:-1]] = 0
            fallback_ids = self._unknown_id
        ids = np.repeat(ids, repeats)
        ids[ids == NO_PIECE] = fallback_ids
        list_offsets = np.append(0, np.cumsum(repeats)[separators])
        return pa.ListArray.from_arrays(list_offsets.astype(np.int32), ids)

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)


class PieceDecoder:
    """Decodes batches of piece id lists into texts."""

    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(
            map(model.surface, range(len(model.pieces))), pa.binary()
        )
        self._unknown_id = model.kinds.index(UNKNOWN)
        self._dropped_if_first = np.array(
            [
                model.drops_first_mark and piece.startswith(WORD_BOUNDARY_MARKER)
                for piece in model.pieces
            ]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Return the decoded text of each id list."""
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, piece_offsets = get_string_buffers(self._surfaces.take(ids))
        list_offsets = value_offsets(id_lists)
        text_offsets = piece_offsets[list_offsets - list_offsets[0]]
        starts = text_offsets[:-1].copy()
        ends = text_offsets[1:]
        is_non_empty = starts < ends
        first_visible = (
            np.searchsorted(piece_offsets, starts[is_non_empty], "right") - 1
        )
        starts[is_non_empty] += self._dropped_if_first[ids[first_visible]]
        return pa.array(
            (_decode_utf8(data[start:end]) for start, end in zip(starts, ends)),
            pa.string(),
        )


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return _UNDECODED_BYTE.sub("\ufffd", str(data, "utf-8", "surrogateescape"))
