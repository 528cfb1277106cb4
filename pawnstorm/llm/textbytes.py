"""Many texts as one array of bytes, so that NumPy can work on a whole batch at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# Bytes joined at once; one longer text is a block of its own.
BLOCK = 1 << 21

# Lower case for ASCII letters. UTF-8's two-byte Latin capitals are folded in fold_case.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def blocks(texts: Iterable[str | bytes | None], pad: int, size: int = BLOCK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first, data, starts)`` for runs of texts joined by ``pad`` spaces.

    ``first`` is the run's first text, ``data`` its UTF-8 bytes and ``starts``
    each text's first byte. Every text is followed by the padding, the first
    also comes after it. A null text is an empty one.
    """
    gap = b" " * pad
    first, held, total = 0, [], 0
    for i, text in enumerate(texts):
        raw = text if isinstance(text, bytes) else (text or "").encode("utf-8", "surrogatepass")
        if held and total + len(raw) > size:
            yield first, *_joined(held, gap)
            first, held, total = i, [], 0
        held.append(raw)
        total += len(raw) + pad
    if held:
        yield first, *_joined(held, gap)


def _joined(parts: list[bytes], gap: bytes) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(gap + gap.join(parts) + gap, dtype=np.uint8)
    lengths = np.fromiter((len(p) + len(gap) for p in parts), np.int64, len(parts))
    return data, len(gap) + np.concatenate(([0], np.cumsum(lengths[:-1])))


def fold_case(data: np.ndarray) -> np.ndarray:
    """``data`` with ASCII and accented Latin capitals in lower case."""
    out = _LOWER[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    out[accented] += 32
    return out


def byte_codes(seed: int, kind: type = np.uint64) -> np.ndarray:
    """A fixed odd random number for each byte value, the base of all rolling hashes here."""
    return np.random.Generator(np.random.PCG64(seed)).integers(0, np.iinfo(kind).max, 256, dtype=kind) | kind(1)
