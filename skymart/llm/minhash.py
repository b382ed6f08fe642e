"""MinHash locality-sensitive hashing (LSH): similar sets are likely to collide in at least one signature band."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from skymart.llm.batches import Ragged
from skymart.llm.screening import Signatures
from skymart.llm.words import mix_hashes


@dataclass(frozen=True)
class LshBanding:
    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, threshold: float, recall: float, max_hashes: int = 128
    ) -> LshBanding:
        """Return the most selective banding whose collision probability at ``threshold`` is at least ``recall``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot give a recall of {recall} at a similarity of {threshold}"
        )

    def collision_chance(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def sign(self, sets: Ragged) -> Signatures:
        """Compute one hash per band for each non-empty set of token hashes. Sets sharing one are a candidate pair."""
        tokens = sets.values.astype(np.uint32)
        starts = sets.offsets[:-1]
        multipliers = mix_hashes(np.arange(1, self.bands * self.rows + 1)).astype(
            np.uint32
        ) | np.uint32(1)
        keys = np.repeat(np.arange(self.bands)[:, None] << 32, len(starts), axis=1)
        for band, band_multipliers in enumerate(
            multipliers.reshape(self.bands, self.rows)
        ):
            for multiplier in band_multipliers:
                keys[band] = mix_hashes(
                    keys[band] + np.minimum.reduceat(tokens * multiplier, starts)
                )
        return Signatures(
            np.arange(len(starts)).repeat(self.bands),
            keys.T.ravel(),
            np.ones(keys.size, np.int64),
        )
