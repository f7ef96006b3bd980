"""Near-duplicate similarity settings and weighted MinHash LSH for candidate generation."""

from dataclasses import dataclass

import numpy as np

from gustline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Lets a similarity exactly at the threshold pass despite floating-point rounding.
_ROUNDING_TOLERANCE = 1e-9
_TABLE_ROWS = 2**12
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class Similarity:
    """Weighted Jaccard similarity of TF-IDF shingles: the sum of minima over the sum of maxima.

    Attributes:
        threshold: The minimum similarity for two texts to be near-duplicates.
        shingle_words: The number of words per shingle. Text is lowercased and split on ASCII
            whitespace. A text with fewer words forms a single shingle.
        idf_floor: The minimum IDF, as a fraction of the IDF of a shingle found in only one text.
            Without it, near-duplicates would score lower the more of them there are, because their
            shared shingles become frequent. 0 gives plain IDF.
        bands: The number of LSH bands. Texts are compared if they match in at least one band.
        rows: The number of samples per band. The defaults miss 1 in 20,000 pairs at the threshold.
        seed: The random seed for sampling.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_floor: float = 0.75
    bands: int = 25
    rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 0 <= self.idf_floor <= 1:
            raise ValueError("threshold must lie in (0, 1] and idf_floor in [0, 1]")
        if min(self.shingle_words, self.bands, self.rows) < 1:
            raise ValueError("shingle_words, bands and rows must be at least 1")

    @property
    def cutoff(self) -> float:
        """The effective threshold, lowered to allow for floating-point rounding."""
        return self.threshold * (1 - _ROUNDING_TOLERANCE)

    def weights(
        self, term_freqs: np.ndarray, doc_freqs: np.ndarray, num_texts: int
    ) -> np.ndarray:
        """Compute the TF-IDF weights of shingles from their term and document frequencies."""
        idf, max_idf = (
            1 + np.log((1 + num_texts) / (1 + freq)) for freq in (doc_freqs, 1)
        )
        return (1 + np.log(term_freqs)) * np.maximum(idf, self.idf_floor * max_idf)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class WeightedSampler:
    """Weighted MinHash using improved consistent weighted sampling (ICWS).

    Two texts' samples collide with probability equal to their similarity. See Ioffe, "Improved
    Consistent Sampling, Weighted Minhash and L1 Sketching" (2010). A shingle needs the same random
    values r, c and beta wherever it occurs. Regenerating them would dominate the runtime, so four
    parts of its hash index into seeded lookup tables instead.
    """

    def __init__(self, similarity: Similarity) -> None:
        rng = np.random.default_rng(similarity.seed)
        shape = (_TABLE_ROWS, similarity.bands * similarity.rows)
        self._rows = similarity.rows
        self._gamma = rng.gamma(2, size=shape).astype(np.float32)
        self._uniform = rng.random(shape, np.float32)
        self._exponential = rng.exponential(size=shape).astype(np.float32)

    def samples(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: a hash of each sample's index, shingle and quantization step t."""
        sample_ids = np.arange(self._gamma.shape[1])
        min_log_a = np.full(len(sample_ids), np.inf, np.float32)
        selected = np.zeros(len(sample_ids), np.uint64)
        steps = np.zeros(len(sample_ids), np.int64)
        table_rows = shingles.view(np.uint16).reshape(-1, 4) % _TABLE_ROWS
        log_weights = np.log(weights).astype(np.float32)[:, None]
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = slice(start, start + _SHINGLE_BATCH_SIZE)
            r_rows, beta_rows, *c_rows = table_rows[batch].T
            r = self._gamma[r_rows]
            beta = self._uniform[beta_rows]
            c = self._exponential[c_rows[0]] + self._exponential[c_rows[1]]
            t = np.floor(log_weights[batch] / r + beta)
            log_a = np.log(c) - r * (t - beta + 1)

            best = log_a.argmin(axis=0)
            improved = np.flatnonzero(log_a[best, sample_ids] < min_log_a)
            min_log_a[improved] = log_a[best[improved], improved]
            steps[improved] = t[best[improved], improved]
            selected[improved] = shingles[batch][best[improved]]
        return mix64(
            selected + mix64((steps * len(sample_ids) + sample_ids).view(np.uint64))
        )

    def buckets(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band."""
        return (
            self.samples(shingles, weights)
            .reshape(-1, self._rows)
            .sum(axis=1)
            .view(np.int64)
        )
