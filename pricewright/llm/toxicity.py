"""Toxicity classifier based on a sentence-level string-kernel support vector machine (SVM).

The kernel of two sentences is the sum of the subsequence kernel over all pairs of their words.
The Nystroem method (Williams and Seeger, 2001) approximates it with landmark words, so training
time is linear in the number of sentences. A sentence's margin is then a sum of per-word
contributions, which each worker computes once and caches.

A label may apply to a sentence or a whole document. Every sentence in a clean text is a negative
example. Sentences in toxic texts are labelled iteratively by multiple-instance learning (Andrews
et al., 2002): first by words overrepresented in toxic texts, then by their SVM margins.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.arrays import iter_batch_slices
from pricewright.llm.documents import sample_labels
from pricewright.llm.linear import LinearModel, calibrate, fit_svm, sigmoid
from pricewright.llm.sentences import Sentences
from pricewright.llm.string_kernel import Landmarks
from pricewright.llm.tasks import make_batch_udf, broadcast_with_code
from pricewright.llm.words import WHITESPACE_TO_SPACE_LOWER, Words
from pricewright.workspace import ScratchSpace

_MAX_CACHED_WORDS = 2**19
_MAX_WORD_LENGTH = 32
_WORDS_PER_BATCH = 2**14
_RIDGE_PENALTY = 0.1
_DEDUP_SHINGLE_WORDS = 8
_STEM_LENGTHS = (4, 5, 6, 7)
# A candidate word's toxic-to-clean frequency ratio must significantly exceed this value.
_MIN_LIFT = 3
# Additive smoothing, so that words absent from clean texts have a nonzero expected count.
_SMOOTHING_COUNT = 0.25


@dataclass(frozen=True)
class ToxicityTrainingOptions:
    """Training sample limits and model size.

    Training uses at most ``max_labelled`` labelled texts, downsampled to about ``max_bytes``.
    Texts larger than ``max_bytes / 16`` are excluded. Each of the ``turns`` iterations fits on
    at most ``max_sentences`` sentences, including hard negatives.
    """

    max_labelled: int = 8_000
    max_bytes: int = 2**24
    max_sentences: int = 12_000
    n_landmarks: int = 384
    turns: int = 2


@dataclass(frozen=True)
class ToxicityModel:
    """SVM weights per landmark, plus a pooling model that maps sentence margins to a text score."""

    landmarks: Landmarks
    machine: LinearModel
    pooling: LinearModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that each text is toxic.

        The score uses all of a text's sentences and is independent of other rows. Null texts and
        texts without words score the same as a text of clearly clean sentences.
        """
        scorer = broadcast_with_code(docs.sparkSession, _Scorer(self))
        score_udf = make_batch_udf(
            lambda texts: pa.array(scorer.value.scores(texts)), "double"
        )
        return docs.withColumn("score", score_udf("text"))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, options: ToxicityTrainingOptions | None = None
) -> ToxicityModel:
    """Fit a model on ``docs`` joined by ``doc_id`` to the 0/1 ``toxic`` column of ``labels``.

    Null and conflicting labels are ignored, and near-duplicate texts are counted once. If only
    one class is present, every text is assigned to it. With no labels, every text scores 0.5.
    """
    options = options or ToxicityTrainingOptions()
    sampled_labels = F.broadcast(
        sample_labels(docs, labels, "toxic", options.max_labelled)
    )
    eligible_docs = docs.select("doc_id", "text").filter(
        F.octet_length("text") <= options.max_bytes / 16
    )
    with ScratchSpace(docs.sparkSession, "toxicity-sample") as scratch:
        labelled_df = scratch.table(
            eligible_docs.join(sampled_labels, "doc_id")
            .select("text", "label")
            .distinct()
        )
        n_bytes = labelled_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        sampled_df = labelled_df.filter(
            F.pmod(F.xxhash64("text"), F.lit(n_bytes)) < options.max_bytes
        )
        sample = sampled_df.toArrow().sort_by(
            [("text", "ascending"), ("label", "ascending")]
        )
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy(), options)


def train(
    texts: pa.Array, labels: np.ndarray, options: ToxicityTrainingOptions
) -> ToxicityModel:
    """Fit the model on an in-memory sample."""
    keep_mask = _near_dedup_mask(texts)
    sentences = Sentences(texts.filter(keep_mask))
    labels = labels[keep_mask]
    rng = np.random.default_rng(0)
    candidates = _find_toxic_word_candidates(sentences, labels)
    landmarks = _select_landmarks(sentences.vocabulary, candidates, options.n_landmarks)
    nystrom = landmarks.nystrom_map()

    is_candidate = np.isin(np.arange(len(sentences.vocabulary)), candidates)
    margins = sentences.totals(is_candidate.astype(float)) - 0.5
    for _ in range(options.turns):
        toxic, clean = _select_training_sentences(
            sentences, labels, margins, options.max_sentences, rng
        )
        obfuscated = [[_obfuscate_word(word, rng) for word in words] for words in toxic]
        features = (
            _compute_sentence_kernels(landmarks, clean + toxic + obfuscated) @ nystrom
        )
        fitted = fit_svm(
            features, np.arange(len(features)) >= len(clean), _RIDGE_PENALTY
        )
        svm = LinearModel(nystrom @ fitted.weights, fitted.bias)
        contributions = _compute_margin_contributions(
            landmarks, svm, sentences.vocabulary
        )
        margins = sentences.totals(contributions) + svm.bias
    return ToxicityModel(
        landmarks,
        svm,
        calibrate(_aggregate_sentence_margins(sentences, margins), labels),
    )


class _Scorer:
    def __init__(self, model: ToxicityModel) -> None:
        self._model = model
        self._shares: dict[str, float] = {}

    def scores(self, texts: pa.Array) -> np.ndarray:
        model = self._model
        cache = self._shares
        sentences = Sentences(texts)
        new_words = list(filterfalse(cache.__contains__, sentences.vocabulary))
        cache.update(
            zip(
                new_words,
                _compute_margin_contributions(
                    model.landmarks, model.machine, new_words
                ).tolist(),
            )
        )
        contributions = np.fromiter(map(cache.__getitem__, sentences.vocabulary), float)
        for word in new_words:
            if len(cache) > _MAX_CACHED_WORDS or len(word) > _MAX_WORD_LENGTH:
                del cache[word]
        margins = sentences.totals(contributions) + model.machine.bias
        return sigmoid(
            model.pooling.margins(_aggregate_sentence_margins(sentences, margins))
        )


def _near_dedup_mask(texts: pa.Array) -> np.ndarray:
    """Return a mask of texts whose smallest shingle hashes match those of no earlier text.

    Without deduplication, near duplicates of one toxic text would make all of its words appear
    overrepresented in toxic texts.
    """
    seen_hashes = set()
    keep_mask = np.zeros(len(texts), bool)
    for row in range(len(texts)):
        words = Words(texts[row : row + 1], WHITESPACE_TO_SPACE_LOWER)
        min_hashes = np.sort(words.run_hashes(*words.shingles(_DEDUP_SHINGLE_WORDS)))[
            :3
        ].tolist()
        keep_mask[row] = seen_hashes.isdisjoint(min_hashes)
        seen_hashes.update(min_hashes)
    return keep_mask


def _find_toxic_word_candidates(sentences: Sentences, labels: np.ndarray) -> np.ndarray:
    """Return the IDs of words significantly overrepresented in toxic texts, alone or by stem.

    Results are sorted by document frequency in toxic texts, in descending order.
    """
    vocabulary = pa.array(sentences.vocabulary, pa.string())
    token_text_ids = np.repeat(sentences.text_of, np.diff(sentences.offsets))
    pair_keys = np.sort(token_text_ids * len(vocabulary) + sentences.words)
    text_ids, word_ids = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(vocabulary)
    )
    toxic_counts = np.bincount(word_ids, labels[text_ids])
    clean_counts = np.bincount(word_ids, 1 - labels[text_ids])
    ratio_threshold = _MIN_LIFT * (toxic_counts.sum() + 1) / (clean_counts.sum() + 1)

    is_significant = np.zeros(len(vocabulary), bool)
    for length in (*_STEM_LENGTHS, _MAX_WORD_LENGTH):
        prefixes = pc.utf8_slice_codeunits(vocabulary, 0, length)
        stem_ids = prefixes.dictionary_encode().indices.to_numpy()
        expected = ratio_threshold * (
            np.bincount(stem_ids, clean_counts) + _SMOOTHING_COUNT
        )
        observed = np.maximum(np.bincount(stem_ids, toxic_counts), expected)
        # Negative log of the Chernoff bound on the Poisson upper-tail probability.
        neg_log_bound = observed * np.log(observed / expected) - (observed - expected)
        is_significant |= neg_log_bound[stem_ids] > np.log(len(vocabulary) + 1)
    exceeds_min_lift = toxic_counts > ratio_threshold * clean_counts
    is_short = pc.utf8_length(vocabulary).to_numpy() <= _MAX_WORD_LENGTH
    candidates = np.flatnonzero(is_significant & exceeds_min_lift & is_short)
    return candidates[np.argsort(-toxic_counts[candidates], kind="stable")]


def _select_landmarks(
    vocabulary: list[str], candidates: np.ndarray, n_landmarks: int
) -> Landmarks:
    """Select the top candidate words and the words most similar to them as landmarks."""
    top_candidates = candidates[: n_landmarks // 2]
    blocks = Landmarks([vocabulary[word_id] for word_id in top_candidates]).kernel(
        vocabulary
    )
    similarity = np.concatenate(
        [np.zeros(0), *(block.max(1, initial=0) for block in blocks)]
    )
    selected_ids = np.argsort(-similarity, kind="stable")[:n_landmarks]
    return Landmarks([vocabulary[word_id] for word_id in selected_ids])


def _select_training_sentences(
    sentences: Sentences,
    labels: np.ndarray,
    margins: np.ndarray,
    max_sentences: int,
    rng: np.random.Generator,
) -> tuple[list[list[str]], list[list[str]]]:
    """Sample toxic and clean sentences for the next training iteration.

    Part of ``max_sentences`` is reserved for an obfuscated copy of each toxic sentence.
    """
    max_toxic = max_sentences // 6
    in_toxic_text = labels[sentences.text_of] == 1
    toxic_ids = rng.permutation(np.flatnonzero(in_toxic_text & (margins > 0)))[
        :max_toxic
    ]
    clean_ids = rng.permutation(np.flatnonzero(~in_toxic_text))
    hard_negatives = clean_ids[
        np.argsort(-margins[clean_ids], kind="stable")[: 2 * max_toxic]
    ]
    return sentences.spell(toxic_ids), sentences.spell(
        np.union1d(hard_negatives, clean_ids[: 2 * max_toxic])
    )


def _obfuscate_word(word: str, rng: np.random.Generator) -> str:
    """Insert a character absent from all landmarks, so the SVM learns to ignore such insertions."""
    position = int(rng.random() * (len(word) + 1))
    return f"{word[:position]}*{word[position:]}"


def _compute_sentence_kernels(
    landmarks: Landmarks, sentences: list[list[str]]
) -> np.ndarray:
    """Compute the kernel matrix between sentences and landmarks."""
    kernel_matrix = np.zeros((len(sentences), len(landmarks.words)))
    for batch_slice in iter_batch_slices(list(map(len, sentences)), _WORDS_PER_BATCH):
        word_to_id = {
            word: i
            for i, word in enumerate(dict.fromkeys(chain(*sentences[batch_slice])))
        }
        word_kernels = np.vstack(list(landmarks.kernel(list(word_to_id))))
        encoded_sentences = (
            [word_to_id[word] for word in words] for words in sentences[batch_slice]
        )
        kernel_matrix[batch_slice] = [
            word_kernels[word_ids].sum(0) for word_ids in encoded_sentences
        ]
    return kernel_matrix


def _compute_margin_contributions(
    landmarks: Landmarks, svm: LinearModel, words: list[str]
) -> np.ndarray:
    """Compute each word's contribution to the margin of its sentence."""
    blocks = (
        np.einsum("wl,l->w", block, svm.weights) for block in landmarks.kernel(words)
    )
    return np.concatenate([np.zeros(0), *blocks])


def _aggregate_sentence_margins(
    sentences: Sentences, margins: np.ndarray
) -> np.ndarray:
    """Compute per-text features: the maximum margin and the sum and density of positive margins."""
    text_ids = sentences.text_of
    n_texts = sentences.n_texts
    max_margins = np.full(n_texts, -1.0)
    np.maximum.at(max_margins, text_ids, margins)
    positive_sums = np.bincount(text_ids, margins.clip(0), n_texts)
    n_words = np.bincount(text_ids, np.diff(sentences.offsets), n_texts)
    per_hundred_words = 100 * positive_sums / (n_words + 100)
    return np.column_stack(
        [np.tanh(max_margins), np.log1p(positive_sums), np.log1p(per_hundred_words)]
    )
