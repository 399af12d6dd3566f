"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies.

Tasks process Arrow batches without a shuffle. Each text is split at boundaries that no piece can span, giving
roughly word-sized segments. Segments missing from the task's cache are merged by the `agenda` module, and the
result is validated against the `sentencepiece` library before it is used or cached.
"""

import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.agenda import MergeRules
from tallyhouse.llm.batches import (
    to_list_array,
    run_offsets,
    positions_in_runs,
    run_sums,
    sanitize_text,
    with_computed_columns,
)
from tallyhouse.llm.words import Words, code_points

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_SEGMENTS_PER_CALL = 8
# Merging uses up to about 40x a text's size in memory, so chunks are smaller here than for other operators.
_CHUNK_SIZE = 1 << 20
_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")


class LibraryMismatch(RuntimeError):
    """Raised when a result differs from the `sentencepiece` library's, as happens with unigram models."""


class SegmentCache:
    """A cache of token ids by segment, limited to `max_bytes`.

    Frequent words tend to appear before the cache fills. Segments that do not fit are merged again in each chunk.
    """

    def __init__(self, max_bytes: int = 8 << 20):
        self._max_bytes = max_bytes
        self._segments = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def ids_of(
        self, segments: pa.Array, merge: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of distinct segments, passing only cache misses to `merge`."""
        indices = pc.index_in(segments, self._segments).fill_null(-1).to_numpy()
        is_miss = indices < 0
        indices = np.where(is_miss, len(self._segments) + is_miss.cumsum() - 1, indices)
        new_segments = segments.filter(is_miss)
        ids = pa.concat_arrays([self._ids, merge(new_segments)])
        if self._segments.nbytes + new_segments.nbytes + ids.nbytes <= self._max_bytes:
            self._segments, self._ids = (
                pa.concat_arrays([self._segments, new_segments]),
                ids,
            )
        return ids.take(indices)


class PieceModel:
    """A vocabulary of scored pieces. It is serialized with the tasks, so executors do not need the model file."""

    def __init__(self, model_proto: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model_proto)
        self._size = processor.vocab_size()
        pieces = processor.id_to_piece(list(range(self._size)))
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        inner_surfaces, first_surfaces = [], []
        for token_id, piece in enumerate(pieces):
            surface = first_surface = processor.decode([token_id]).encode()
            if processor.is_byte(token_id):
                surface = first_surface = bytes.fromhex(piece[3:5])
                self._byte_ids[surface[0]] = token_id
            elif not (processor.is_control(token_id) or processor.is_unknown(token_id)):
                surface = piece.replace(_SPACE_MARKER, " ").encode()
                self._ids[piece] = token_id
            inner_surfaces.append(surface)
            first_surfaces.append(first_surface)
        # The first piece of a text decodes without the leading space added during encoding.
        self._surfaces = pa.array(inner_surfaces + first_surfaces, pa.binary())
        self._is_control = np.array([not surface for surface in inner_surfaces])
        self._rules = MergeRules(
            self._ids,
            np.array([processor.get_score(token_id) for token_id in range(self._size)]),
        )
        self._spans_words = any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in self._ids
        )
        self._prefix = processor.normalize("a")[:-1]

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, defaulting to `DEFAULT_MODEL` in the `TOKENIZER_DIR` directory."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    def encode(
        self, texts: pa.Array, cache: SegmentCache | None = None
    ) -> pa.ListArray:
        """Encode texts as token ids, validating each uncached segment and the entire first text against the library."""
        texts = texts.to_pylist()
        segments = Words.from_lists(
            self._segmented([self.library.normalize(text).encode() for text in texts])
        )
        segment_ids = (cache or SegmentCache()).ids_of(
            segments.vocabulary, self._merged
        )
        ids = _concat_lists(segment_ids.take(segments.codes), segments.counts)
        self._confirm(
            texts[:1],
            ids[:1].to_pylist(),
            self.library.encode(texts[:1], num_threads=1),
        )
        return ids

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids, validating the first result against the library."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self._size), flat_ids, self.library.unk_id()
        )
        counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        first_ids = flat_ids[: counts[0]].tolist()
        offsets = run_offsets(counts)
        visible_positions = np.append(
            np.flatnonzero(~self._is_control[flat_ids]), len(flat_ids)
        )
        first_positions = visible_positions[
            np.searchsorted(visible_positions, offsets[:-1])
        ]
        # Split runs at control ids, since bytes on either side must not combine into one character.
        splits = np.union1d(offsets, np.flatnonzero(self._is_control[flat_ids]))
        flat_ids[first_positions[first_positions < offsets[1:]]] += self._size
        runs = pc.binary_join(
            to_list_array(self._surfaces.take(flat_ids), np.diff(splits)),
            pa.scalar(b""),
        ).to_pylist()
        runs, first_runs = [_decode_bytes(run) for run in runs], np.searchsorted(
            splits, offsets
        )
        texts = [
            "".join(runs[start:end]) for start, end in zip(first_runs, first_runs[1:])
        ]
        self._confirm([first_ids], texts[:1], [self.library.decode(first_ids)])
        return texts

    def _segmented(self, normalized: list[bytes]) -> pa.ListArray:
        """Split each text before every run of spaces, unless pieces can span word boundaries."""
        data = np.frombuffer(b"".join(normalized), np.uint8)
        marker = _SPACE_MARKER.encode()
        offsets = run_offsets(np.array(list(map(len, normalized))))
        splits = np.zeros(len(data) + 1, bool)
        splits[offsets] = True
        if not self._spans_words:
            spaces = np.flatnonzero(
                (data[:-2] == marker[0])
                & (data[1:-1] == marker[1])
                & (data[2:] == marker[2])
            )
            splits[spaces[np.diff(spaces, prepend=spaces[:1]) != len(marker)]] = True
        splits = np.flatnonzero(splits)
        segments = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        )
        return to_list_array(segments, np.diff(np.searchsorted(splits, offsets)))

    def _merged(self, segments: pa.Array) -> pa.ListArray:
        characters, lengths = code_points(segments)
        codes, uniques = pd.factorize(characters)
        symbols = np.array(
            [
                self._ids.get(chr(code_point), self._size + code_point)
                for code_point in uniques.tolist()
            ]
        )
        ids = self._to_ids(*self._rules.merge(symbols[codes], lengths))
        self._confirm_segments(segments, ids)
        return ids

    def _to_ids(self, symbols: np.ndarray, counts: np.ndarray) -> pa.ListArray:
        """Map symbols to ids. Out-of-vocabulary characters use byte fallback if available, else one unknown per run."""
        if not self._byte_ids:
            is_unknown = symbols >= self._size
            keep_mask = ~(is_unknown & np.roll(is_unknown, 1)) | (
                positions_in_runs(counts) == 0
            )
            symbols = np.where(is_unknown, self.library.unk_id(), symbols)[keep_mask]
            counts = run_sums(keep_mask, counts)
        codes, uniques = pd.factorize(symbols)
        ids_per_symbol = [
            (
                [symbol]
                if symbol < self._size
                else [
                    self._byte_ids[byte] for byte in chr(symbol - self._size).encode()
                ]
            )
            for symbol in uniques.tolist()
        ]
        return _concat_lists(
            pa.array(ids_per_symbol, _TOKEN_IDS_TYPE).take(codes), counts
        )

    def _confirm_segments(self, segments: pa.Array, ids: pa.ListArray) -> None:
        """Validate segments against the library, batching them where concatenation preserves their boundaries."""
        leading_space, trailing_space = (
            predicate(segments, _SPACE_MARKER).to_numpy(False)
            for predicate in (pc.starts_with, pc.ends_with)
        )
        joins_previous = (
            leading_space & ~np.roll(trailing_space, 1) & (not self._spans_words)
        )
        joins_previous[::_SEGMENTS_PER_CALL] = False
        counts = np.diff(np.flatnonzero(~joins_previous), append=len(segments))
        texts = pc.binary_join(
            to_list_array(segments, counts), pa.scalar("", segments.type)
        )
        # The library adds the prefix itself, so a prefix-only text cannot be validated.
        can_validate = pc.not_equal(texts, self._prefix)
        texts = [
            text.removeprefix(self._prefix)
            for text in texts.filter(can_validate).to_pylist()
        ]
        actual = _concat_lists(ids, counts).filter(can_validate)
        expected = self.library.encode(texts, num_threads=1)
        if actual != pa.array(expected, _TOKEN_IDS_TYPE):
            self._confirm(texts, actual.to_pylist(), expected)

    @staticmethod
    def _confirm(inputs: list, actual: list, expected: list) -> None:
        if actual != expected:
            mismatch = next(
                item
                for item, result, reference in zip(inputs, actual, expected)
                if result != reference
            )
            raise LibraryMismatch(
                f"The sentencepiece library disagrees on {mismatch!r:.200}"
            )


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add `ids`, the token ids of the full `text` without BOS or EOS. Null or empty text gives an empty list."""
    cache = SegmentCache()
    return with_computed_columns(
        docs,
        sanitize_text(),
        lambda texts: [model.encode(texts, cache)],
        "ids array<int>",
        _CHUNK_SIZE,
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add `decoded`, the text decoded from `ids`.

    A null list is treated as empty. Null and out-of-vocabulary ids decode to the unknown piece, control ids are
    skipped, and each invalid UTF-8 byte becomes U+FFFD.
    """
    return with_computed_columns(
        df, col("ids"), lambda ids: [model.decode(ids)], "decoded string"
    )


def encode_and_decode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode and decode in a single Python worker pass, to inspect the text a model will be trained to generate."""
    cache = SegmentCache()

    def round_trip(texts: pa.Array) -> tuple:
        ids = model.encode(texts, cache)
        return ids, model.decode(ids)

    return with_computed_columns(
        docs, sanitize_text(), round_trip, "ids array<int>, decoded string", _CHUNK_SIZE
    )


def _concat_lists(lists: pa.ListArray, counts: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups whose sizes are given by `counts`."""
    return to_list_array(
        lists.flatten(), run_sums(lists.value_lengths().to_numpy(), counts)
    )


def _decode_bytes(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _UNDECODED_BYTE.sub("�", data.decode(errors="surrogateescape"))
