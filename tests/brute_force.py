"""Single-machine reference implementations used to verify the library's results."""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterable, Sequence

import numpy as np


def fold(text: str | None) -> str:
    return (
        unicodedata.normalize("NFKD", (text or "").lower())
        .encode("ascii", "ignore")
        .decode()
    )


def tokens(text: str | None) -> list[str]:
    return re.findall(r"\w\w+", fold(text))


def shuffle_keys(keys: Iterable, seed: int) -> list:
    return sorted(
        set(keys), key=lambda key: hashlib.md5(f"{seed}:{key}".encode()).hexdigest()
    )


def errors(actual: Sequence[float], predicted: Sequence[float]) -> dict[str, float]:
    actual = np.asarray(actual)
    predicted = np.asarray(predicted)
    mse = np.mean((actual - predicted) ** 2)
    return {
        "mape": np.mean(np.abs(1 - predicted / actual)),
        "mse": mse,
        "r2": 1 - mse / actual.var(),
    }


class DensePca:
    """Reference TF-IDF and PCA on a dense document-term matrix."""

    def __init__(
        self, texts: Sequence[str | None], variance_ratio: float = 0.9
    ) -> None:
        self.terms = sorted({term for text in texts for term in tokens(text)})
        self.idf = (
            np.log((1 + len(texts)) / (1 + (self._counts(texts) > 0).sum(axis=0))) + 1
        )
        vectors = self.vectors(texts)
        self.mean = vectors.mean(axis=0)
        self.covariance = np.cov(vectors, rowvar=False)
        _, singular_values, components = np.linalg.svd(
            vectors - self.mean, full_matrices=False
        )
        self.spectrum = singular_values**2 / (len(texts) - 1)
        k = (
            int(
                np.argmax(
                    np.cumsum(self.spectrum) > variance_ratio * self.spectrum.sum()
                )
            )
            + 1
        )
        self.eigenvalues = self.spectrum[:k]
        self.directions = components[:k].T

    def vectors(self, texts: Sequence[str | None]) -> np.ndarray:
        tfidf = self._counts(texts) * self.idf
        norms = np.linalg.norm(tfidf, axis=1, keepdims=True)
        return tfidf / np.where(norms > 0, norms, 1)

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        return (
            (self.vectors(texts) - self.mean)
            @ self.directions
            / np.sqrt(self.eigenvalues)
        )

    def _counts(self, texts: Sequence[str | None]) -> np.ndarray:
        return np.array(
            [
                [doc_tokens.count(term) for term in self.terms]
                for doc_tokens in map(tokens, texts)
            ]
        )


def assert_same_up_to_rotation(actual: np.ndarray, expected: np.ndarray) -> None:
    """Compare Gram matrices, which ignore sign flips and the basis chosen for tied eigenvalues."""
    assert actual.shape == expected.shape
    np.testing.assert_allclose(actual @ actual.T, expected @ expected.T, atol=1e-6)
