"""Perfect binary codes whose codewords serve as anchors (join keys) in a Hamming-distance join.

Every word is within the covering radius R of exactly one codeword, its home anchor. Any word within
t bits of it is then within R + t of that anchor, so replicating each word to all codewords within
R + t co-locates every close pair. See Afrati et al., "Anchor-Points Algorithms for Hamming and
Edit Distances Using MapReduce" (2014).

A code as long as the fingerprint would need a replication factor of about 650, so the 64 bits are
first XOR-folded to a shorter code length. Folding never increases distance, so no pair is missed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keeps the broadcast table of bit-flip masks under a million rows for both codes.
MAX_DISTANCE = 5


@dataclass(frozen=True)
class CoveringCode:
    """A perfect cyclic code, defined by its length, generator polynomial and covering radius."""

    length: int
    generator: int
    radius: int

    @property
    def check_bits(self) -> int:
        return self.generator.bit_length() - 1

    def share_per_anchor(self, distance: int) -> float:
        """Return the fraction of uniformly distributed fingerprints that each anchor receives."""
        ball_volume = sum(
            math.comb(self.length, k) for k in range(self.radius + distance + 1)
        )
        return ball_volume / 2**self.length

    def replicate(
        self, df: DataFrame, fingerprint_col: str, distance: int
    ) -> DataFrame:
        """Replicate each row to every `anchor` within the covering radius plus `distance`.

        Exactly one replica of each row has `is_home` set.
        """
        if not 0 <= distance <= MAX_DISTANCE:
            raise ValueError(f"the distance must be between 0 and {MAX_DISTANCE} bits")
        shift_exprs = (
            f"({fingerprint_col} >>> {shift})" for shift in range(0, 64, self.length)
        )
        word_expr = f"({' ^ '.join(shift_exprs)}) & {2**self.length - 1}"
        parity_exprs = (
            f"((bit_count(word & {mask}) & 1) << {bit})"
            for bit, mask in enumerate(self._checks())
        )
        keyed_df = df.withColumn("word", F.expr(word_expr))
        keyed_df = keyed_df.withColumn("syndrome", F.expr(" | ".join(parity_exprs)))
        flips_df = df.sparkSession.createDataFrame(self._flips(distance))
        replicas_df = keyed_df.join(F.broadcast(flips_df), "syndrome").withColumn(
            "flip", F.explode("flips")
        )
        is_home = F.bit_count("flip") <= self.radius
        anchor = F.expr("word ^ flip")
        return replicas_df.select(
            *df.columns, anchor.alias("anchor"), is_home.alias("is_home")
        )

    def _checks(self) -> list[int]:
        """Return a parity-check mask for each syndrome bit (the word modulo the generator)."""
        remainders = [1]
        for _ in range(self.length - 1):
            shifted = remainders[-1] << 1
            remainders.append(
                shifted ^ self.generator if shifted >> self.check_bits else shifted
            )
        return [
            sum(
                (remainder >> bit & 1) << position
                for position, remainder in enumerate(remainders)
            )
            for bit in range(self.check_bits)
        ]

    def _flips(self, distance: int) -> pa.Table:
        """Map each syndrome to the bit-flip masks that turn its words into nearby codewords."""
        flips_by_weight = [np.zeros(1, np.int64)]
        for _ in range(self.radius + distance):
            prev = flips_by_weight[-1]
            flips_by_weight.append(
                np.hstack([prev[prev < 1 << k] | 1 << k for k in range(self.length)])
            )
        flips = np.concatenate(flips_by_weight)
        syndromes = sum(
            (np.bitwise_count(flips & mask) & 1).astype(np.int32) << bit
            for bit, mask in enumerate(self._checks())
        )
        grouped = pa.table({"syndrome": syndromes, "flip": flips}).group_by("syndrome")
        return grouped.aggregate([("flip", "list")]).rename_columns(
            {"flip_list": "flips"}
        )


GOLAY = CoveringCode(length=23, generator=0b110001110101, radius=3)
HAMMING = CoveringCode(length=31, generator=0b100101, radius=1)


def choose_code(
    num_fingerprints: int, distance: int, max_anchor_rows: int
) -> CoveringCode:
    """Choose the code with less replication, unless its anchors would exceed `max_anchor_rows`.

    At distance 2, the Golay code has 4,096 anchors and a replication factor of 22, while the
    Hamming code has 67 million anchors and a factor of 156. Both find the same pairs.
    """
    return (
        GOLAY
        if num_fingerprints * GOLAY.share_per_anchor(distance) <= max_anchor_rows
        else HAMMING
    )
