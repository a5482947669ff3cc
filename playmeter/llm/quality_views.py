"""Feature extraction for the two co-training views, and the logistic regression fitted on each."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from playmeter.llm import words as W

METADATA_SLOTS = 128
KNOT_QUANTILES = (0.03, 0.1, 0.3, 0.5, 0.7, 0.9, 0.97)
SHORT_WORD_BYTES = 3

# Byte classes whose relative frequencies are used as features. Any other ASCII character counts as a symbol.
BYTE_CLASSES = (
    bytes(range(ord("a"), ord("z") + 1)) + bytes(range(128, 256)),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b" \t",
    b"\n\r",
    b".,;:'\"()-",
)


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: word count, byte class ratios, word length, and word, bigram and line repetition."""
    n_docs = len(texts)
    raw_texts = [text or b"" for text in texts.cast(pa.binary()).to_pylist()]
    byte_to_class = np.full(256, len(BYTE_CLASSES))
    for class_id, class_bytes in enumerate(BYTE_CLASSES):
        byte_to_class[list(class_bytes)] = class_id
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in raw_texts
        ]
    )
    class_counts = byte_counts @ np.eye(len(BYTE_CLASSES) + 1)[byte_to_class]

    words, offsets = W.split_words(texts)
    doc_indices = W.parent_indices(offsets)
    hashes = W.hash_words(words)
    lengths = pc.binary_length(words).to_numpy()
    n_words = np.maximum(np.diff(offsets), 1)
    bigram_starts, bigram_offsets = W.ngram_starts(offsets, 2)
    adjacent_repeats = bigram_starts[hashes[bigram_starts] == hashes[bigram_starts + 1]]
    lines, line_offsets = W.flatten_lists(pc.split_pattern(texts, "\n"))
    return np.column_stack(
        [
            np.log1p(np.diff(offsets)),
            class_counts / np.maximum(class_counts.sum(axis=1, keepdims=True), 1),
            np.log1p(np.bincount(doc_indices, lengths, n_docs) / n_words),
            np.bincount(doc_indices, lengths <= SHORT_WORD_BYTES, n_docs) / n_words,
            np.bincount(doc_indices[adjacent_repeats], minlength=n_docs) / n_words,
            *_repetition_ratios(hashes, offsets),
            *_repetition_ratios(
                W.ngram_hashes(hashes, 2)[bigram_starts], bigram_offsets
            ),
            *_repetition_ratios(W.hash_strings(lines), line_offsets),
        ]
    )


def _repetition_ratios(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fractions of items that duplicate any earlier item and that duplicate the most frequent one."""
    n_docs = len(offsets) - 1
    sizes = np.maximum(np.diff(offsets), 1)
    doc_indices = W.parent_indices(offsets)
    index_bits = np.uint64(n_docs.bit_length())
    keys = np.sort(
        doc_indices.astype(np.uint64) << (np.uint64(64) - index_bits)
        | hashes >> index_bits
    )
    run_starts = np.flatnonzero(W.change_mask(keys))
    repeats = np.diff(run_starts, append=len(keys)) - 1
    max_repeats = np.zeros(n_docs, np.int64)
    np.maximum.at(max_repeats, doc_indices[run_starts], repeats)
    return (
        np.bincount(doc_indices[run_starts], repeats, n_docs) / sizes,
        max_repeats / sizes,
    )


def metadata_features(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Map each column to a slot by feature hashing. Numbers are binned on a log2 scale; null is its own category."""

    def hash_to_slot(name: str) -> Column:
        is_numeric = isinstance(docs.schema[name].dataType, NumericType)
        value = (
            F.floor(F.log2(F.abs(docs[name].cast("double")) + 1))
            if is_numeric
            else docs[name]
        )
        return F.pmod(F.xxhash64(F.lit(name), value), F.lit(METADATA_SLOTS))

    return F.array(*map(hash_to_slot, columns)).cast("array<float>")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class Logistic:
    """L2-regularised logistic regression. Predicts 0.5 when fitted on an empty dataset."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, reg_param: float = 1.0
    ) -> "Logistic":
        """Fit with Newton's method, halving each step until it lowers the loss."""
        design = np.column_stack([np.ones(len(features)), features])
        penalty = np.array([reg_param / 100] + [reg_param] * features.shape[1])

        def loss(weights: np.ndarray) -> float:
            return (
                np.logaddexp(0, (1 - 2 * labels) * (design @ weights)).sum()
                + penalty @ weights**2 / 2
            )

        weights = np.zeros(design.shape[1])
        for _ in range(50):
            probabilities = sigmoid(design @ weights)
            hessian = (
                design.T * (probabilities * (1 - probabilities))
            ) @ design + np.diag(penalty)
            step = np.linalg.solve(
                hessian, design.T @ (labels - probabilities) - penalty * weights
            )
            while np.abs(step).max() > 1e-4 and loss(weights + step) > loss(weights):
                step /= 2
            weights += step
            if np.abs(step).max() <= 1e-4:
                break
        return cls(weights)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 per row. Identical rows get identical results regardless of batch position."""
        return self.weights[0] + (features * self.weights[1:]).sum(axis=1)


@dataclass(frozen=True)
class Ramps:
    """A piecewise-linear basis with quantile knots, letting a linear model fit nonlinear effects without extrapolating."""

    knots: np.ndarray

    @classmethod
    def of(cls, features: np.ndarray) -> "Ramps":
        """Fit the knots to the quantiles of each feature."""
        return cls(
            np.quantile(
                features if len(features) else np.zeros((1, 1)),
                [0, *KNOT_QUANTILES, 1],
                axis=0,
            )
        )

    def __call__(self, features: np.ndarray) -> np.ndarray:
        widths = np.diff(self.knots, axis=0)
        ramps = np.clip(
            (features[:, None, :] - self.knots[:-1])
            / np.where(widths > 0, widths, np.inf),
            0,
            1,
        )
        return ramps.reshape(len(features), ramps.shape[1] * ramps.shape[2])


def one_hot(slots: np.ndarray) -> np.ndarray:
    """Encode each row's metadata slots as a binary indicator vector."""
    indicators = np.zeros((len(slots), METADATA_SLOTS))
    np.put_along_axis(indicators, slots.astype(np.int64), 1, axis=1)
    return indicators
