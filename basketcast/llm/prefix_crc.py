"""Compute the CRC-32 of any substring from the prefix CRCs at its start and end.

A CRC is linear over GF(2): ``crc(a + b) == shifted(crc(a), len(b)) ^ crc(b)``, where shifting
multiplies by ``x ** (8 * len(b))`` modulo the CRC polynomial. Given the CRC of every prefix, the
bytes before a substring can be cancelled out in a few table lookups, whatever the substring length.
"""

import zlib
from itertools import accumulate

import numpy as np

# IEEE 802.3 CRC-32 polynomial, in bit-reflected form.
POLYNOMIAL = 0xEDB88320

LANE_BYTES = 128
# Shifts under 2 ** SHORT_BITS bytes take one step; longer shifts add a step per higher set bit.
SHORT_BITS = 7
LENGTH_BITS = 32


class PrefixCrc:
    """Lookup tables (0.6 MB in total) for computing prefix CRCs and shifting CRCs.

    A shift is a linear map on 32 bits. Its table stores the result for all 256 values of each of
    the four bytes, so shifting a CRC is the XOR of four lookups.
    """

    def __init__(self):
        self.step = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            self.step = self.step >> 1 ^ (self.step & 1) * np.uint32(POLYNOMIAL)

        shift_tables = [
            np.concatenate([np.arange(256, dtype=np.uint32) << 8 * i for i in range(4)])
        ]
        for _ in range(2**SHORT_BITS):
            shift_tables.append(
                self.step[shift_tables[-1] & 255] ^ shift_tables[-1] >> 8
            )
        self.doubling = [shift_tables.pop()]
        for _ in range(SHORT_BITS + 1, LENGTH_BITS):
            self.doubling.append(
                _apply_linear_map(self.doubling[-1], self.doubling[-1])
            )
        self.short = np.concatenate(shift_tables)

    def scan(self, data: np.ndarray) -> np.ndarray:
        """Return ``crc32(data[:i])`` for every ``i`` from 0 to ``len(data)`` inclusive.

        The data is split into lanes that are processed in one vectorized pass, each seeded with
        the CRC of the preceding bytes.
        """
        lanes = np.pad(data, (0, LANE_BYTES - len(data) % LANE_BYTES)).reshape(
            -1, LANE_BYTES
        )
        seeds = accumulate(
            lanes[:-1], lambda crc, lane: zlib.crc32(lane, crc), initial=0
        )
        register = ~np.fromiter(seeds, np.uint32, len(lanes))
        registers = np.empty((LANE_BYTES, len(lanes)), np.uint32)
        for offset, next_bytes in enumerate(lanes.T.copy()):
            registers[offset] = register
            register = (
                self.step.take(register.astype(np.uint8) ^ next_bytes) ^ register >> 8
            )
        return ~registers.T.ravel()[: len(data) + 1]

    def between(
        self, prefix_crcs: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return ``crc32(data[start:end])`` for each range, given the output of ``scan(data)``."""
        return prefix_crcs[ends] ^ self.shifted(prefix_crcs[starts], ends - starts)

    def shifted(self, crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each CRC's contribution to the checksum after appending ``lengths`` more bytes."""
        low_bits = lengths & (2**SHORT_BITS - 1)
        high_bits = lengths >> SHORT_BITS
        crcs = _apply_linear_map(self.short, crcs, 1024 * low_bits)
        long_indices = np.flatnonzero(high_bits)
        for bit, table in enumerate(
            self.doubling[: int(high_bits.max(initial=0)).bit_length()]
        ):
            indices = long_indices[high_bits[long_indices] >> bit & 1 == 1]
            crcs[indices] = _apply_linear_map(table, crcs[indices])
        return crcs


def _apply_linear_map(
    tables: np.ndarray, crcs: np.ndarray, offset: np.ndarray | int = 0
) -> np.ndarray:
    """Apply to each CRC the linear map whose lookup table starts at its ``offset``."""
    lookups = (
        tables.take((crcs >> 8 * i & 255) + (offset + 256 * i)) for i in range(4)
    )
    return np.bitwise_xor.reduce(list(lookups))
