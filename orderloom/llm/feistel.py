"""A keyed permutation over an integer range of arbitrary size (Black and Rogaway, CT-RSA 2002)."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

FEISTEL_ROUNDS = 10


class KeyedPermutation:
    """Maps each integer to its successor in a secret order, avoiding fixed points; with `undo`, to its predecessor.

    The order is defined by a Feistel network over the value's two digits in base ceil(sqrt(size)). Out-of-range
    results are re-encrypted (cycle walking). Each `domain` has its own order.
    """

    def __init__(self, key: str | bytes, undo: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(
            key.encode() if isinstance(key, str) else key
        ).digest()
        self._step = -1 if undo else 1

    def number(self, value: int, size: int, domain: str) -> int:
        subkey = hashlib.blake2b(f"{size:x} {domain}".encode(), key=self._key).digest()
        rank = _walk(value, size, subkey, range(FEISTEL_ROUNDS), 1)
        return _walk(
            (rank + self._step) % size, size, subkey, range(FEISTEL_ROUNDS)[::-1], -1
        )

    def choices[T](
        self, values: Sequence[T], options: Sequence[Sequence[T]], domain: str
    ) -> list[T]:
        """Permute `values` within the Cartesian product of `options`, using a mixed-radix encoding."""
        encoded = 0
        for value, allowed in zip(values, options, strict=True):
            encoded = encoded * len(allowed) + allowed.index(value)
        encoded = self.number(encoded, math.prod(map(len, options)), domain)
        permuted = []
        for allowed in reversed(options):
            encoded, idx = divmod(encoded, len(allowed))
            permuted.append(allowed[idx])
        return permuted[::-1]


def _walk(value: int, size: int, subkey: bytes, rounds: range, sign: int) -> int:
    base = math.isqrt(size - 1) + 1
    byte_width = base.bit_length() // 8 + 1
    while True:
        halves = list(divmod(value, base))
        for round_idx in rounds:
            mask = hashlib.shake_256(
                subkey
                + bytes([round_idx])
                + halves[1 - round_idx % 2].to_bytes(byte_width)
            )
            halves[round_idx % 2] = (
                halves[round_idx % 2]
                + sign * int.from_bytes(mask.digest(byte_width + 16))
            ) % base
        if (value := halves[0] * base + halves[1]) < size:
            return value
