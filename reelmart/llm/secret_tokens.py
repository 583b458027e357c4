"""Batch tokenization and feature extraction for the secret tagger: token shape, neighbouring words and file type."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmart.llm.crf import FeatureTable
from reelmart.llm.word_arrays import lengths_to_offsets

# Byte class bit flags. A token is a run of the first five classes, or a single punctuation mark or newline.
_LOWER, _UPPER, _DIGIT, _JOINER, _FOREIGN, _MARK, _SPACE = (
    1 << bit for bit in range(7)
)
_BYTE_CLASS_MEMBERS = {
    _LOWER: string.ascii_lowercase.encode(),
    _UPPER: string.ascii_uppercase.encode(),
    _DIGIT: string.digits.encode(),
    _JOINER: b"_-+/",
    _FOREIGN: range(128, 256),
    _SPACE: b" \t\v\f\r",
}
_BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (c for c, members in _BYTE_CLASS_MEMBERS.items() if byte in members), _MARK
        )
        for byte in range(256)
    ],
    "u1",
)
_IS_HEX = np.isin(np.arange(256), list(string.hexdigits.encode()))

_LENGTH_BIN_EDGES = [2, 4, 6, 8, 12, 16, 20, 28, 36, 37, 48]
_TRANSITION_BIN_EDGES = [1, 2, 3, 5, 8, 12, 20]
_N_SHAPES = _SPACE * 2 * (len(_LENGTH_BIN_EDGES) + 1)

_CUE_PATTERN = "pass|pwd|secret|token|key|auth|bearer|credential|kennwort|contrase"
_ISSUER_PREFIX = "^(A[KS]IA|gh[opsu]_|glpat-|xox[abp]-|[sr]k[-_]|AIza|eyJ|npm_|hf_)"
_FILE_TYPE_PATTERNS = (
    "PRIVATE KEY-----",
    r"(?m)^\s*[\w.\"-]+\s*[:=]\s*\S+,?$",
    r"(?m)[;{})]$",
)

# Attributes used as features, keyed by offset from the current token.
_FEATURE_TEMPLATES = {
    -4: ["cue"],
    -3: ["cue"],
    -2: ["cue", "word", "shape"],
    -1: ["cue", "word", "shape"],
    0: ["cue", "word", "shape", "churn", "issuer"],
    1: ["word", "shape"],
    2: ["shape"],
}
_CONTEXT_RADIUS = 4


@dataclass
class Tokens:
    """A tokenized batch. Token `i` is `types[codes[i]]`, at byte `starts[i]` of the concatenated texts in `data`."""

    texts: pa.Array
    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    types: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        data, text_starts = _get_bytes_and_offsets(texts)
        byte_classes = _BYTE_CLASS_LOOKUP.take(data)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = (byte_classes[1:] | byte_classes[:-1]) >= _MARK
        is_boundary[text_starts] = True
        is_token_byte = byte_classes != _SPACE
        starts = np.flatnonzero(is_boundary[:-1] & is_token_byte)
        ends = np.flatnonzero(is_boundary[1:] & is_token_byte) + 1
        buffers = pa.py_buffer(lengths_to_offsets(ends - starts)), pa.py_buffer(
            data[is_token_byte]
        )
        encoded = pa.LargeStringArray.from_buffers(
            len(starts), *buffers
        ).dictionary_encode()
        return cls(
            texts,
            data,
            text_starts,
            starts,
            ends,
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.starts, self.text_starts))

    def code_points(self, byte_offsets: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets within the given texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        position, text_start = (
            offsets - np.searchsorted(continuations, offsets)
            for offsets in (byte_offsets, self.text_starts[text_idx])
        )
        return position - text_start

    def features(self, vocabulary: pa.Array) -> tuple[list[FeatureTable], int]:
        """Return the feature tables for all tokens and the feature count. Out-of-vocabulary words share one id."""
        attributes = _compute_token_attributes(self.types, vocabulary)
        token_counts = self.per_text
        # Pad each text with a sentinel token type so that context windows never reach into another text.
        positions = np.arange(len(self.codes)) + np.repeat(
            np.arange(1, len(token_counts) + 1) * _CONTEXT_RADIUS, token_counts
        )
        padded_codes = np.full(
            len(self.codes) + (len(token_counts) + 1) * _CONTEXT_RADIUS, len(self.types)
        )
        padded_codes[positions] = self.codes

        tables, n_features = [], 0
        for offset, names in _FEATURE_TEMPLATES.items():
            columns = []
            for values, n_values in (attributes[name] for name in names):
                columns.append(n_features + np.append(values, n_values))
                n_features += n_values + 1
            tables.append(
                FeatureTable(padded_codes[positions + offset], np.stack(columns).T)
            )

        file_type_flags = sum(
            _matches(self.texts, pattern) << bit
            for bit, pattern in enumerate(_FILE_TYPE_PATTERNS)
        )
        # Feature crosses: shape with file type, and shape with whether the token is adjacent to the previous one.
        context_ids = np.repeat(file_type_flags * 2, token_counts) + (
            self.starts == np.roll(self.ends, 1)
        )
        cardinalities = (1 << len(_FILE_TYPE_PATTERNS), 2, _N_SHAPES)
        file_type, is_adjacent, shape = np.indices(cardinalities).reshape(3, -1)
        columns = []
        for values in (
            is_adjacent,
            is_adjacent * _N_SHAPES + shape,
            file_type * _N_SHAPES + shape,
        ):
            columns.append(n_features + values)
            n_features += values.max() + 1
        rows = context_ids * _N_SHAPES + attributes["shape"][0][self.codes]
        return [*tables, FeatureTable(rows, np.stack(columns).T)], n_features


def _compute_token_attributes(
    types: pa.Array, vocabulary: pa.Array
) -> dict[str, tuple[np.ndarray, int]]:
    """Return each attribute's value per token type and its cardinality. `churn` measures byte class transitions."""
    data, offsets = _get_bytes_and_offsets(types)
    byte_classes = _BYTE_CLASS_LOOKUP.take(data)
    starts = offsets[:-1]
    length_bin = np.searchsorted(_LENGTH_BIN_EDGES, np.diff(offsets), "right")
    n_length_bins = len(_LENGTH_BIN_EDGES) + 1
    class_flags = np.bitwise_or.reduceat(byte_classes, starts).astype(
        int
    ) * 2 + np.logical_and.reduceat(_IS_HEX[data], starts)
    cum_transitions = lengths_to_offsets(byte_classes[1:] != byte_classes[:-1])
    transition_bin = np.searchsorted(
        _TRANSITION_BIN_EDGES,
        cum_transitions[offsets[1:] - 1] - cum_transitions[starts],
        "right",
    )
    lowercased = pc.ascii_lower(types)
    return {
        "shape": (class_flags * n_length_bins + length_bin, _N_SHAPES),
        "churn": (
            transition_bin * n_length_bins + length_bin,
            (len(_TRANSITION_BIN_EDGES) + 1) * n_length_bins,
        ),
        "word": (
            pc.index_in(lowercased, vocabulary).fill_null(len(vocabulary)).to_numpy(),
            len(vocabulary) + 1,
        ),
        "cue": (_matches(lowercased, _CUE_PATTERN), 2),
        "issuer": (_matches(types, _ISSUER_PREFIX) * (np.diff(offsets) >= 16), 2),
    }


def _matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, pattern)
        .to_numpy(zero_copy_only=False)
        .astype(int)
    )


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their offsets: the start of each, followed by the end of the last."""
    large_strings = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = large_strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_strings) + 1, large_strings.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
