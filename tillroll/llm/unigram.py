"""SentencePiece Unigram encoding (Viterbi search) and decoding."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.functions.text import quoted
from tillroll.llm.arrays import (
    sizes_to_offsets,
    pack_binary,
    places,
    set_default_arrow_batch_size,
    find_run_offsets,
    slice_batches,
    unpack_binary,
)
from tillroll.llm.double_array import DoubleArrayTrie

SPACE_MARKER = "▁"

_BYTE_PIECES = {f"<0x{byte:02X}>": byte for byte in range(256)}
# How far an unknown character scores below the rarest piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0
_START_POSITIONS_PER_CHUNK = 2**16


class UnigramTokenizer:
    """Segments text into the pieces with the highest total log score.

    A piece's id is its index in ``pieces``. Pieces with a score of None, such as ``<s>``, are never
    emitted and decode to an empty string. The 256 pieces ``<0x00>`` to ``<0xFF>`` are required as
    byte fallback for out-of-vocabulary characters. Text is not normalised, and a literal space
    marker in the input is encoded as bytes, so round trips are always lossless.
    """

    def __init__(self, pieces: Sequence[str], scores: Sequence[float | None]):
        if not _BYTE_PIECES.keys() <= set(pieces):
            raise ValueError("The vocabulary lacks the byte pieces <0x00> to <0xFF>")
        unknown_score = (
            min((s for s in scores if s is not None), default=0.0) - _UNKNOWN_PENALTY
        )
        self._scores = np.zeros(len(pieces))
        piece_bytes = [b""] * len(pieces)
        fallback_ids = {}
        normal_ids = {}
        for piece_id, (piece, score) in enumerate(zip(pieces, scores, strict=True)):
            if (byte := _BYTE_PIECES.get(piece)) is not None:
                piece_bytes[piece_id] = bytes([byte])
                fallback_ids[piece_bytes[piece_id]] = piece_id
                self._scores[piece_id] = 0.0 if byte & 0xC0 == 0x80 else unknown_score
            elif piece and score is not None:
                piece_bytes[piece_id] = piece.replace(SPACE_MARKER, " ").encode()
                normal_ids[piece_bytes[piece_id]] = piece_id
                self._scores[piece_id] = score
        self._trie = DoubleArrayTrie(fallback_ids | normal_ids)
        self._spellings = pa.array(piece_bytes, pa.binary())
        self._lengths = np.array(list(map(len, piece_bytes)))
        self._adjoin = np.zeros(2**16, bool)
        self._adjoin[
            [a << 8 | b for key in normal_ids for a, b in zip(key, key[1:])]
        ] = True

    @classmethod
    def from_model(cls, path: str) -> "UnigramTokenizer":
        """Load pieces and scores from a SentencePiece model file with byte fallback.

        BPE models store integer ranks instead of log scores. These are converted to log
        probabilities using Zipf's law, so token ids match the model but segmentation may differ.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            i: model.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            ranks = list(enumerate(sorted(scores), 1))
            harmonic = sum(1 / rank for rank, _ in ranks)
            scores = {i: -math.log(rank * harmonic) for rank, i in ranks}
        return cls([model.id_to_piece(i) for i in ids], [scores.get(i) for i in ids])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids after prepending a space. Null or empty text has no tokens.

        A token cannot span a byte pair that occurs in no piece, so texts are split at those pairs,
        mostly into words, and each distinct segment is searched only once.
        """
        data, offsets = unpack_binary(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], 32)
        offsets = offsets + sizes_to_offsets(non_empty)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._adjoin[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pack_binary(data, boundaries).dictionary_encode()
        paths = self._best_paths(*unpack_binary(segments.dictionary)).take(
            segments.indices
        )
        return pa.ListArray.from_arrays(
            paths.offsets.take(boundaries.searchsorted(offsets)), paths.values
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids and strip its leading space. A null list gives an empty string.

        Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        data, offsets = unpack_binary(self._spellings.take(valid_ids))
        counts = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        byte_strings = pack_binary(data, offsets[sizes_to_offsets(counts)]).to_pylist()
        texts = [
            text.removeprefix(b" ").decode(errors="replace") for text in byte_strings
        ]
        return pa.array(texts, pa.string())

    def _best_paths(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Run a vectorised Viterbi search over all segments, advancing one byte per step."""
        sizes = np.diff(offsets)
        depths = places(sizes)
        segment_ends = np.repeat(offsets[1:], sizes)
        depth_dtype = np.min_scalar_type(sizes.max(initial=0))
        depth_order = np.argsort(depths.astype(depth_dtype), kind="stable")
        best_score = np.full(len(data) + 1, -np.inf)
        last_piece = np.zeros(len(data) + 1, np.int32)
        for chunk_start in range(0, len(data), _START_POSITIONS_PER_CHUNK):
            starts = depth_order[chunk_start : chunk_start + _START_POSITIONS_PER_CHUNK]
            match_indices, pieces = self._trie.matches(
                data, starts, segment_ends[starts]
            )
            starts = starts[match_indices]
            ends = starts + self._lengths[pieces]
            scores = self._scores[pieces]
            step_offsets = find_run_offsets(depths[starts]).tolist()
            for step in map(slice, step_offsets, step_offsets[1:]):
                total = scores[step] + (
                    best_score[starts[step]] if depths[starts[step.start]] else 0.0
                )
                is_better = total > best_score[ends[step]]
                improved = ends[step][is_better]
                best_score[improved], last_piece[improved] = (
                    total[is_better],
                    pieces[step][is_better],
                )
        on_path = np.zeros(len(data) + 1, bool)
        pos = offsets[1:]
        segment_starts = offsets[:-1]
        while len(pos):
            on_path[pos] = True
            pos = pos - self._lengths[last_piece[pos]]
            pos, segment_starts = (
                pos[pos > segment_starts],
                segment_starts[pos > segment_starts],
            )
        token_offsets = np.cumsum(on_path, dtype=np.int32)[offsets]
        return pa.ListArray.from_arrays(token_offsets, last_piece[on_path])


def encode(
    docs: DataFrame,
    tokenizer: UnigramTokenizer,
    keep: Sequence[str] = ("doc_id",),
    verify: bool = False,
) -> DataFrame:
    """Return each row's ``keep`` columns, ``token_ids`` and ``n_tokens``, without a shuffle.

    With ``verify``, also add ``round_trip``, which is true if the ids decode to the original text.
    Null text is treated as empty and has no tokens. Duplicate rows are preserved.
    """
    output_schema = StructType.fromDDL(
        "token_ids array<int>, n_tokens long, round_trip boolean"
    )
    text = coalesce(col("text").cast("string"), lit("")).alias("text")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids = tokenizer.encode(batch["text"])
            columns = [batch["kept"], ids, pc.list_value_length(ids).cast(pa.int64())]
            if verify:
                columns.append(pc.equal(tokenizer.decode(ids), batch["text"]))
            yield pa.record_batch(
                columns, ["kept", *output_schema.names][: len(columns)]
            )

    return _map_with_passthrough(
        docs, keep, text, encode_batches, output_schema.fields[: 3 if verify else 2]
    )


def decode(
    encoded: DataFrame, tokenizer: UnigramTokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns and the ``text`` decoded from its ``token_ids``."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "token_ids"):
            texts = tokenizer.decode(batch["token_ids"])
            yield pa.record_batch([batch["kept"], texts], ["kept", "text"])

    text_field = StructField("text", StringType())
    return _map_with_passthrough(
        encoded, keep, col("token_ids"), decode_batches, [text_field]
    )


def _map_with_passthrough(
    df, keep, input_col, map_fn, output_fields: list[StructField]
) -> DataFrame:
    """Apply ``map_fn`` to ``input_col``; ``output_fields`` replace same-named ``keep`` columns."""
    set_default_arrow_batch_size(df.sparkSession)
    names = [field.name for field in output_fields]
    passthrough = struct(
        *[quoted(name) for name in keep if name.lower() not in names]
    ).alias("kept")
    df = df.select(passthrough, input_col)
    schema = StructType([df.schema["kept"], *output_fields])
    return df.mapInArrow(map_fn, schema).select("kept.*", *names)
