"""The words of a batch of texts as NumPy arrays, for the operators that hash them inside tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A task works on this much text at a time, or on one text if that is longer. Its arrays are some twenty times as large.
CHUNK_BYTES = 4 << 20

# Odd multipliers for two unrelated polynomial hashes modulo 2^64.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


@dataclass
class Words:
    """The words of all texts in a row: those of text `i` are `codes[offsets[i]:offsets[i + 1]]` in the `vocabulary`."""

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts, none of them null, at ASCII white space."""
        parts = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        encoded = parts.values.filter(is_word).dictionary_encode()
        return cls(
            encoded.indices.to_numpy(),
            encoded.dictionary,
            lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The text and the first position of every run of `width` words, in order."""
        return ranges(self.offsets[:-1], np.maximum(self.sizes - width + 1, 0))

    def hashes(
        self, starts: np.ndarray, lengths: np.ndarray | int, base: int = HASH_BASES[0]
    ) -> np.ndarray:
        """Rabin-Karp hashes of runs of words, each taken in constant time from the prefix sums of the polynomial."""
        powers, inverses = (
            _powers(factor, len(self.codes)) for factor in (base, pow(base, -1, 2**64))
        )
        prefixes = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(self._word_hashes * powers, out=prefixes[1:])
        return splitmix64_finalize(
            (prefixes[starts + lengths] - prefixes[starts]) * inverses[starts]
        )

    def passages(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Runs of words as texts, with one space between words."""
        chosen = self.vocabulary.take(self.codes[ranges(starts, lengths)[1]])
        return pc.binary_join(
            build_list_array(lengths, chosen), pa.scalar(" ", chosen.type)
        )

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        distinct = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[self.codes]


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about `PIECE_BYTES` in their `text` column."""
    for batch in batches:
        yield from (batch[rows] for rows in get_chunk_slices(batch["text"]))


def get_chunk_slices(texts: pa.Array) -> list[slice]:
    piece = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // CHUNK_BYTES
    return [slice(first, first + length) for first, length in zip(*find_runs(piece))]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given lengths begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For all members of many integer ranges: the number of the range, and the member."""
    owner = np.repeat(np.arange(len(starts)), lengths)
    return (
        owner,
        np.arange(len(owner)) + (starts - lengths_to_offsets(lengths)[:-1])[owner],
    )


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first index and the length of each stretch in which no column changes."""
    begins = np.ones(len(columns[0]), bool)
    begins[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    firsts = np.flatnonzero(begins)
    return firsts, np.diff(firsts, append=len(begins))


def build_list_array(
    lengths: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map of 64-bit values in which every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
