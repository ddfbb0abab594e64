"""Improved consistent weighted sampling (Ioffe, 2010).

Two weighted sets produce the same sample with a probability equal to their weighted Jaccard
similarity: the sum of the element-wise minimum weights divided by the sum of the maximum weights.
"""

import numpy as np

from tallyhouse.llm.arrays import GOLDEN_RATIO, mix64

_KEY_BATCH_SIZE = 128


class WeightedMinHash:
    """Computes a signature of `bands * band_size` samples and hashes each band to an LSH key."""

    def __init__(self, bands: int, band_size: int, seed: int):
        self._bands = bands
        self._count = bands * band_size
        rng = np.random.default_rng(seed)
        self._factors = (
            rng.integers(2**32, size=(2, 5, 1, self._count), dtype=np.uint32) | 1
        )
        self._salts = rng.integers(2**64, size=self._count, dtype=np.uint64)

    def samples(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one hash per sample, combining the selected key and its quantized log weight."""
        keys = mix64(keys.astype(np.uint64) ^ self._salts[0])
        log_weights = np.log(weights, dtype=np.float32)[:, None]
        min_log_a = np.full(self._count, np.inf, np.float32)
        signature = np.zeros(self._count, np.uint64)
        sample_idx = np.arange(self._count)
        for start in range(0, len(keys), _KEY_BATCH_SIZE):
            batch = slice(start, start + _KEY_BATCH_SIZE)
            u1, u2, u3, u4, beta = self._uniforms(keys[batch])
            r, c = -np.log(u1 * u2), -np.log(u3 * u4)
            t = np.floor(log_weights[batch] / r + beta)
            log_a = np.log(c) - r * (t - beta + 1)  # Notation follows Ioffe (2010).

            min_idx = log_a.argmin(axis=0)
            selected_t = t[min_idx, sample_idx].astype(np.int64).view(np.uint64)
            is_new_min = log_a[min_idx, sample_idx] < min_log_a
            signature = np.where(
                is_new_min, keys[batch][min_idx] + selected_t * GOLDEN_RATIO, signature
            )
            min_log_a = np.minimum(min_log_a, log_a[min_idx, sample_idx])
        return signature

    def band_keys(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH key per band. Two sets share a key if all samples in that band match."""
        samples = mix64(self.samples(keys, weights) ^ self._salts)
        return samples.reshape(self._bands, -1).sum(axis=1).view(np.int64)

    def _uniforms(self, keys: np.ndarray) -> np.ndarray:
        """Return five uniform values in (0, 1) per key and sample, consistent across sets."""
        low = keys.astype(np.uint32)[:, None]
        high = (keys >> 32).astype(np.uint32)[:, None]
        bits = low * self._factors[0]
        bits += high
        bits ^= bits >> 16
        bits *= self._factors[1]
        bits >>= 9
        uniforms = bits.view(np.int32).astype(np.float32)
        uniforms += 0.5
        uniforms *= 2.0**-23
        return uniforms
