"""Content-defined runs of the byte windows of a text."""

from __future__ import annotations

import numpy as np
import xxhash

#: Starts that one anchor can serve; a power of two.
SPREAD = 128


def window_runs(text: bytes, length: int, spread: int = SPREAD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of each run of windows, and its anchor's kernel start.

    Windows of ``length`` bytes are put together while the same eight bytes,
    the anchor, have the least hash in their middle. Equal windows have the
    same anchor at the same distance, wherever they stand. All windows of an
    anchor hold its kernel, the ``length - spread + 1`` bytes from the kernel start.
    """
    count = len(text) - length + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 3
    grams = np.ndarray((len(text) - 7,), "<u8", text, 0, (1,)) * np.uint64(0x9E3779B97F4A7C15)
    grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    offset = (length - spread) // 2
    least, width = keys[offset:offset + count + spread - 1], 1
    while width < spread:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    firsts = np.flatnonzero(np.diff(anchors, prepend=-1))
    lasts = np.append(firsts[1:], count) - 1
    return firsts, lasts, anchors[firsts] - offset
