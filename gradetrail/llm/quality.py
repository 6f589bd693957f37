"""Text quality classifier based on a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad. Unary potentials use the features of the line and its previous
and next lines. Pairwise potentials encourage adjacent lines to share a label, especially when
their features are similar. The forward-backward algorithm gives each line's marginal probability
of being good, and a text's score is the length-weighted mean of those probabilities.

Labels exist only at document level, so line labels are latent: training maximises the likelihood
of the document labels under that score. The model has a few dozen weights, and scoring takes a
single pass over the texts with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, regexp_count, xxhash64

from gradetrail.llm.arrays import to_list_array, iter_array_chunks, counts_to_offsets
from gradetrail.llm.line_features import FEATURES, LineBatch, describe_lines
from gradetrail.llm.steps import valid_text

THRESHOLD = 0.7

_NUM_LINE_WEIGHTS = 1 + 3 * len(FEATURES)
_NUM_PAIRWISE_WEIGHTS = 2

# Expected fraction of mislabelled documents, and the L2 regularisation strength.
_LABEL_NOISE = 0.02
_RIDGE_PENALTY = 0.05
_MAX_ITERATIONS = 30


class LinearChains:
    """A batch of texts, each represented as a chain of lines, for vectorised CRF inference."""

    def __init__(self, lines: LineBatch):
        offsets = counts_to_offsets(lines.counts)
        self.counts = lines.counts
        self.firsts = offsets[:-1]
        self.lasts = offsets[1:] - 1
        features = lines.features
        bias = np.ones(len(lines.lengths), np.float32)
        prev_features = np.roll(features, 1, axis=0)
        next_features = np.roll(features, -1, axis=0)
        prev_features[self.firsts] = next_features[self.lasts] = 0
        self.line_inputs = np.column_stack(
            [bias, features, prev_features, next_features]
        )
        # Row t holds the features of the edge between lines t and t + 1.
        self.link_inputs = np.column_stack(
            [bias, np.linalg.norm(features - next_features, axis=1)]
        )
        self.link_inputs[self.lasts] = 0
        text_lengths = np.repeat(
            self.per_text(lines.lengths.astype(float)), lines.counts
        )
        self.shares = lines.lengths / np.maximum(text_lengths, 1)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum values over the lines of each text."""
        return np.add.reduceat(values, self.firsts)

    def potentials(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return unary (line is good) and pairwise (adjacent labels match) log-potentials."""
        unary = np.einsum("lf,f->l", self.line_inputs, weights[:_NUM_LINE_WEIGHTS])
        return unary, np.einsum(
            "lf,f->l", self.link_inputs, weights[_NUM_LINE_WEIGHTS:]
        )

    def marginals(
        self, unary: np.ndarray, pairwise: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's probabilities of being good and of matching the next line's label.

        With binary labels, each forward or backward message is a single log-odds value.
        """
        forward, backward = unary.copy(), unary.copy()
        active_chains = np.arange(len(self.counts))
        for step in range(1, self.counts.max(initial=0)):
            active_chains = active_chains[self.counts[active_chains] > step]
            fwd_idx = self.firsts[active_chains] + step
            bwd_idx = self.lasts[active_chains] - step
            forward[fwd_idx] += _message(forward[fwd_idx - 1], pairwise[fwd_idx - 1])
            backward[bwd_idx] += _message(backward[bwd_idx + 1], pairwise[bwd_idx])
        next_backward = np.roll(backward, -1)
        match_log_odds = (
            pairwise
            + np.logaddexp(forward + next_backward, 0)
            - np.logaddexp(forward, next_backward)
        )
        return _sigmoid(forward + backward - unary), _sigmoid(match_log_odds)

    def line_scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the probability that each line is good."""
        return self.marginals(*self.potentials(weights))[0]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the length-weighted mean line score of each text."""
        return self.per_text(self.shares * self.line_scores(weights)).clip(0, 1)

    def slopes(self, weights: np.ndarray) -> np.ndarray:
        """Estimate the Jacobian of scores w.r.t. weights by central differences (Domke, 2010)."""
        (unary, pairwise), epsilon = self.potentials(weights), 1e-4
        marginals_plus = self.marginals(unary + epsilon * self.shares, pairwise)
        marginals_minus = self.marginals(unary - epsilon * self.shares, pairwise)
        grads = (np.subtract(marginals_plus, marginals_minus) / (2 * epsilon)).astype(
            np.float32
        )[:, :, None]
        unary_grads = self.line_inputs * grads[0]
        pairwise_grads = self.link_inputs * grads[1]
        return np.hstack(
            [self.per_text(unary_grads), self.per_text(pairwise_grads)], dtype=float
        )


def _message(log_odds: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
    return np.logaddexp(log_odds + pairwise, 0) - np.logaddexp(log_odds, pairwise)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _train(chains: LinearChains, labels: np.ndarray) -> np.ndarray:
    """Fit the weights by Fisher scoring with a step-halving line search."""

    def predict_proba(weights: np.ndarray) -> np.ndarray:
        return _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * chains.scores(weights)

    def compute_loss(weights: np.ndarray) -> float:
        return (
            _RIDGE_PENALTY * weights @ weights / 2
            - np.log(1 - abs(labels - predict_proba(weights))).sum()
        )

    weights = np.zeros(_NUM_LINE_WEIGHTS + _NUM_PAIRWISE_WEIGHTS)
    best_loss = compute_loss(weights)
    for _ in range(_MAX_ITERATIONS):
        probs = predict_proba(weights)
        jacobian = (1 - 2 * _LABEL_NOISE) * chains.slopes(weights)
        weighted_jacobian_t = jacobian.T / (probs * (1 - probs))
        fisher_information = weighted_jacobian_t @ jacobian + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            fisher_information,
            weighted_jacobian_t @ (labels - probs) - _RIDGE_PENALTY * weights,
        )
        while (new_loss := compute_loss(weights + step)) > best_loss + 1e-9:
            step /= 2
        weights, improvement, best_loss = weights + step, best_loss - new_loss, new_loss
        if improvement <= 1e-4 * best_loss:
            break
    return weights


@dataclass(frozen=True)
class QualityModel:
    """CRF weights: unary weights for the current, previous and next line, then pairwise weights."""

    weights: tuple[float, ...]

    def score(self, text_col: str = "text") -> Column:
        """Return a text's quality score from 0 to 1. Null, empty and blank texts score 0."""
        weights = np.array(self.weights)

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            scores = [
                LinearChains(describe_lines(chunk)).scores(weights)
                for chunk in iter_array_chunks(texts)
            ]
            return pa.array(np.concatenate(scores))

        return quality(valid_text(text_col))

    def line_scores(self, text_col: str = "text") -> Column:
        """Return each line's probability of being good, in order. Null counts as one empty line."""
        weights = np.array(self.weights)

        @arrow_udf("array<double>")
        def line_quality(texts: pa.Array) -> pa.Array:
            chain_batches = (
                LinearChains(describe_lines(chunk))
                for chunk in iter_array_chunks(texts)
            )
            return pa.concat_arrays(
                [to_list_array(c.line_scores(weights), c.counts) for c in chain_batches]
            )

        return line_quality(valid_text(text_col))


def _extract_line_features(texts: pa.Array) -> pa.Array:
    """Return one flat list per text containing the length and features of each line."""
    feature_arrays = []
    for lines in map(describe_lines, iter_array_chunks(texts)):
        matrix = np.hstack([lines.lengths[:, None], lines.features], dtype=np.float32)
        feature_arrays.append(
            to_list_array(matrix.ravel(), lines.counts * matrix.shape[1])
        )
    return pa.concat_arrays(feature_arrays)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_lines: int = 200,
) -> QualityModel:
    """Train on documents (doc_id, text) and labels (doc_id, quality: 1 is good, 0 is bad).

    Samples up to `max_documents` labelled documents of at most `max_lines` lines by hashing the
    id. Only their line features are collected to the driver. Null ids, other label values and
    blank texts are ignored, and rows are not deduplicated. With no usable training data, the
    model scores every line 0.5.
    """
    id_hash = xxhash64("doc_id")
    features_udf = arrow_udf(_extract_line_features, "array<float>")
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select(
        "doc_id", "quality"
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sample = (
        documents.select("doc_id", valid_text().alias("text"))
        .join(
            broadcast(matched_labels.orderBy(id_hash, "quality").limit(max_documents)),
            "doc_id",
        )
        .filter(
            col("text").rlike(r"\S") & (regexp_count("text", lit("\n")) < max_lines)
        )
        .select("doc_id", "quality", features_udf("text").alias("lines"))
        .orderBy(id_hash, "quality", "lines")
        .limit(max_documents)
        .toArrow()
    )
    feature_lists = sample["lines"].combine_chunks()
    width = 1 + len(FEATURES)
    matrix = feature_lists.flatten().to_numpy().reshape(-1, width)
    lines = LineBatch(
        feature_lists.value_lengths().to_numpy() // width, matrix[:, 0], matrix[:, 1:]
    )
    return QualityModel(
        tuple(_train(LinearChains(lines), sample["quality"].to_numpy()).tolist())
    )


def classify(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return doc_id, score and predicted (1 if score >= threshold) for every row.

    Duplicate rows are preserved. All lines are scored regardless of text length, and null or blank
    texts score 0. Other columns are ignored, whatever their names. Empty input returns no rows.
    """
    scored = documents.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that `classify` predicts to be good, with all columns unchanged."""
    return documents.filter(model.score() >= threshold)
