"""Line-based content-defined chunking of a single text.

A rolling hash of the last few lines determines the chunk boundaries. Because boundaries depend on
content, a block of lines yields the same chunks wherever it appears, except at its two ends. Those ends
dominate short blocks, so each text is segmented several ways to produce overlapping chunks.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import xxhash

# A chunk's half-open range of line indices, [start, stop). Blank lines are not indexed.
Span = tuple[int, int]

_HASH_BASE = 1_000_000_007
_HASH_MODULUS = 2**61 - 1


def get_nonblank_lines(text: bytes) -> list[bytes]:
    """Return the lines that are neither empty nor whitespace-only."""
    return [line for line in text.split(b"\n") if line and not line.isspace()]


def remove_lines(text: bytes, indices: Collection[int]) -> bytes:
    """Remove lines by their index in :func:`get_nonblank_lines`.

    Blank lines are kept or removed with the next non-blank line, or with the last one if none follows.
    """
    lines = text.split(b"\n")
    stops = [stop for stop, line in enumerate(lines, 1) if line and not line.isspace()]
    groups = enumerate(pairwise([0, *stops[:-1], len(lines)]))
    return b"\n".join(
        line
        for i, (start, stop) in groups
        if i not in indices
        for line in lines[start:stop]
    )


@dataclass(frozen=True)
class ChunkingConfig:
    """Parameters for content-defined chunking.

    Each of the ``n_cuttings`` segmentations checks one base-``divisor`` digit of the hash of the last
    ``window`` lines against its own target value. A match ends a chunk that has at least ``min_lines``
    lines, and ``max_lines`` forces a boundary. A remainder shorter than ``min_lines`` is merged into the
    last chunk. A line with more than ``paragraph_words`` words is treated as an unwrapped paragraph and
    also emitted as its own chunk; None disables this.

    Chunks with equal ``hash_bits``-bit hashes are then compared in full, so ``hash_bits`` affects only
    performance, not results.
    """

    window: int = 2
    divisor: int = 2
    min_lines: int = 2
    max_lines: int = 16
    n_cuttings: int = 6
    paragraph_words: int | None = 50
    hash_bits: int = 63

    def __post_init__(self) -> None:
        if (
            min(self.window, self.divisor, self.n_cuttings) < 1
            or not 2 <= self.min_lines <= self.max_lines
        ):
            raise ValueError(f"not a valid way to cut multi-line chunks: {self}")
        if not 0 <= self.hash_bits <= 63:
            raise ValueError("hash_bits must be between 0 and 63")

    def _rolling_hashes(self, lines: Sequence[bytes]) -> Iterator[int]:
        hashes = [xxhash.xxh3_64_intdigest(line) for line in lines]
        rolling_hash = 0
        oldest_weight = pow(_HASH_BASE, self.window, _HASH_MODULUS)
        for incoming, outgoing in zip(hashes, [0] * self.window + hashes, strict=False):
            rolling_hash = (
                rolling_hash * _HASH_BASE + incoming - outgoing * oldest_weight
            ) % _HASH_MODULUS
            yield rolling_hash

    def cuttings(self, lines: Sequence[bytes]) -> Iterator[list[Span]]:
        """Yield spans covering all lines for each segmentation, or empty lists if there are too few lines."""
        hashes = list(self._rolling_hashes(lines))
        for segmentation in range(self.n_cuttings):
            digit, target = divmod(segmentation, self.divisor)
            place_value, boundaries = self.divisor**digit, [0]
            for stop, rolling_hash in enumerate(hashes, 1):
                is_boundary = rolling_hash // place_value % self.divisor == target
                if stop - boundaries[-1] >= (
                    self.min_lines if is_boundary else self.max_lines
                ):
                    boundaries.append(stop)
            if len(lines) - boundaries[-1] < self.min_lines:
                boundaries.pop()
            yield list(pairwise([*boundaries, len(lines)]))

    def spans(self, lines: Sequence[bytes]) -> list[Span]:
        """Return the sorted, distinct spans from all segmentations and single-line paragraphs."""
        unique_spans = {
            span for segmentation in self.cuttings(lines) for span in segmentation
        }
        if (limit := self.paragraph_words) is not None:
            unique_spans.update(
                (i, i + 1)
                for i, line in enumerate(lines)
                if len(line.split(None, limit)) > limit
            )
        return sorted(unique_spans)

    def hashed_spans(self, text: bytes) -> list[tuple[int, int, int]]:
        """Return ``(start, stop, hash)`` for each chunk of the text."""
        lines = get_nonblank_lines(text)
        unused_bits = 64 - self.hash_bits
        return [
            (
                start,
                stop,
                xxhash.xxh3_64_intdigest(b"\n".join(lines[start:stop])) >> unused_bits,
            )
            for start, stop in self.spans(lines)
        ]
