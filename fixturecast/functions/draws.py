"""Reproducible uniform draws derived from a hash of their coordinates.

A draw is a function of (seed, fixture coordinates, scenario) only, never
of the partition a row lands in, so a rerun on any cluster layout draws the
same outcomes. The fixture part is hashed once per fixture (``draw_key``);
each scenario then costs one hash of two longs (``uniform``).
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)
_TWO_32 = float(2**32)


def draw_key(seed: int, *coords: Column, method: str = "xxhash64") -> Column:
    """The per-fixture part of a draw: a 64-bit hash (xxhash64) or a text key (md5)."""
    if method == "xxhash64":
        return F.xxhash64(F.lit(seed), *coords)
    if method == "md5":
        return F.concat_ws(":", F.lit(str(seed)), *[c.cast("string") for c in coords])
    raise ValueError(f"unknown hash method {method!r}")


def uniform(key: Column, scenario: Column, method: str = "xxhash64") -> Column:
    """A uniform double in [0, 1) for one scenario of a fixture key.

    ``xxhash64`` keeps 53 bits of the 64-bit hash. ``md5`` reads the first
    eight hex digits of md5("seed:c1:c2:...:scenario"), which other SQL
    engines can reproduce exactly.
    """
    if method == "xxhash64":
        return F.pmod(F.xxhash64(key, scenario.cast("int")), F.lit(2**53)).cast("double") / _TWO_53
    if method == "md5":
        text = F.concat_ws(":", key, scenario.cast("string"))
        return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint").cast("double") / _TWO_32
    raise ValueError(f"unknown hash method {method!r}")


def draw_seed(key: Column, method: str = "xxhash64") -> Column:
    """What ``uniforms`` needs of a fixture key."""
    return F.xxhash64(key) if method == "xxhash64" else key


def uniforms(seeds: np.ndarray, scenarios: np.ndarray, method: str = "xxhash64") -> np.ndarray:
    """The numbers of ``uniform`` inside a task: a row for each seed, a column for each scenario."""
    if method == "md5":
        texts = ((f"{seed}:{scenario}" for scenario in scenarios) for seed in seeds)
        return np.array([[int(hashlib.md5(t.encode()).hexdigest()[:8], 16) / _TWO_32 for t in row] for row in texts])
    # XXH64 of the scenario's four bytes, seeded with the fixture.
    prime1, prime2, prime3, prime5 = np.array(
        [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64
    )
    h = (seeds.view(np.uint64) + prime5 + np.uint64(4))[:, None] ^ (scenarios.astype(np.uint64) * prime1)
    spare = h >> np.uint64(41)
    h <<= np.uint64(23)
    h |= spare
    h *= prime2
    h += prime3
    for shift, prime in ((33, prime2), (29, prime3), (32, None)):
        h ^= np.right_shift(h, np.uint64(shift), out=spare)
        if prime is not None:
            h *= prime
    h &= np.uint64(2**53 - 1)
    return h / _TWO_53
