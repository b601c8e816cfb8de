"""Character n-grams of whole texts as bucket numbers, computed on arrays.

Texts are lower-cased; digits, punctuation and white space become single word
separators. An n-gram is a run of UTF-8 bytes.
"""

from __future__ import annotations

import re

import numpy as np

_SEPARATOR = bytes(i if i >= 128 or 97 <= i <= 122 else 32 for i in range(256))
_SPACES = re.compile(rb"  +")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def letters(text: str | None) -> bytes:
    """Lower-case words of ``text``, each between single spaces; b" " without any."""
    words = (text or "").lower().encode("utf-8", "replace").translate(_SEPARATOR)
    return _SPACES.sub(b" ", b" " + words + b" ")


def buckets(data: bytes, sizes: range, bits: int) -> np.ndarray:
    """Bucket of every n-gram of ``data`` whose length is in ``sizes`` (up to 8)."""
    raw = np.frombuffer(data, dtype=np.uint8)
    code, out = np.zeros(len(raw), dtype=np.uint64), []
    for n in range(1, sizes.stop):
        if len(raw) < n:
            break
        # one byte longer than the codes of the round before
        code = (code[: len(raw) - n + 1] << np.uint64(8)) | raw[n - 1 :]
        if n in sizes:
            out.append(((code + np.uint64(n)) * _ODD) >> np.uint64(64 - bits))
    return np.concatenate(out).astype(np.int64) if out else np.zeros(0, dtype=np.int64)
