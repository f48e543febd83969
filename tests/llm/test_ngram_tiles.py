"""Tiles of the similarity join: unlike sets share none, similar sets share one."""

import numpy as np
import pytest

from tokenpulse.llm.ngram_join import Bands


@pytest.mark.parametrize("percent", [80, 85])
def test_unlike_sets_share_no_tile(percent):
    bands, rng = Bands(percent), np.random.default_rng(percent)
    for size in (5, 40, 150, 400, 1500, 6000):
        band, seen = bands.band(size), set()
        for _ in range(60):
            keys = set(bands.tile_keys(np.unique(rng.integers(0, 2 ** 64, size, dtype=np.uint64)), band).tolist())
            # A small set may leave more segments empty than the reserve; then its empty segments meet others.
            assert size < 50 or not keys & seen
            seen |= keys


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_share_a_tile(percent):
    bands, rng = Bands(percent), np.random.default_rng(percent)
    for size in (1, 2, 7, 12, 60, 300, 2000) * 5:
        a = np.unique(rng.integers(0, 2 ** 64, size, dtype=np.uint64))
        # As different as the threshold allows: some shingles replaced on both sides.
        spoiled = bands.differences(size, size) // 2
        kept = rng.permutation(a)[spoiled:]
        b = np.unique(np.concatenate((kept, rng.integers(0, 2 ** 64, spoiled, dtype=np.uint64))))
        assert set(bands.tile_keys(a, bands.band(size)).tolist()) & set(bands.tile_keys(b, bands.band(size)).tolist())
