"""Quality filtering using fixed thresholds, then an isolation forest over the same statistics.

The forest follows Liu, Ting and Zhou, "Isolation Forest" (2008): random splits isolate outliers in
few steps, so a short mean path length gives a high anomaly score. Split features are sampled in
proportion to their range (Guha et al., "Robust Random Cut Forest", 2016); otherwise one stray
digit would isolate a document as quickly as a page of symbols.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit

from tillwatch.llm.statistics import rate_features, with_labels, with_statistics
from tillwatch.llm.tasks import bounded_sample, checkpoint_to_storage, make_vector_udf

SCORE_STEPS = 1000


@dataclass(frozen=True)
class Forest:
    """Isolation forest stored as complete binary trees, one per array row.

    The children of node ``n`` are ``2n`` and ``2n + 1``.

    Attributes:
        features: Index of the split feature at each node.
        cuts: Split thresholds. Greater values go to the right child.
        lows, highs: Per-feature minimum and maximum of the sampled rows that reached the node.
        remaining: Expected remaining path length at a leaf; NaN at an internal node.
        usual_path: Expected path length for a tree of this size, used to normalise scores.
    """

    features: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    remaining: np.ndarray
    usual_path: float

    @classmethod
    def grow(
        cls, sample: np.ndarray, trees: int, tree_rows: int, seed: int
    ) -> "Forest":
        """Fit each tree on ``tree_rows`` rows of ``sample``, up to depth ``ceil(log2(tree_rows))``."""
        rng = np.random.default_rng(seed)
        tree_rows = min(tree_rows, len(sample))
        first_leaf = 1 << (tree_rows - 1).bit_length()
        shape = (trees, 2 * first_leaf)
        features = np.zeros(shape, np.int64)
        thresholds = np.zeros(shape)
        remaining = np.full(shape, np.nan)
        lows, highs = np.zeros((2, *shape, sample.shape[1]), np.float32)
        for tree in range(trees):
            stack = [(1, sample[rng.choice(len(sample), tree_rows, replace=False)])]
            while stack:
                node, rows = stack.pop()
                low = rows.min(axis=0, initial=np.inf)
                high = rows.max(axis=0, initial=-np.inf)
                cumulative_range = np.cumsum(high - low)
                if node >= first_leaf or cumulative_range[-1] <= 0:
                    remaining[tree, node] = expected_path_length(len(rows))
                    continue
                feature = np.searchsorted(
                    cumulative_range, rng.uniform(0, cumulative_range[-1])
                )
                features[tree, node], lows[tree, node], highs[tree, node] = (
                    feature,
                    low,
                    high,
                )
                thresholds[tree, node] = rng.uniform(low[feature], high[feature])
                right_mask = rows[:, feature] > thresholds[tree, node]
                stack += [
                    (2 * node, rows[~right_mask]),
                    (2 * node + 1, rows[right_mask]),
                ]
        return cls(
            features,
            thresholds,
            lows,
            highs,
            remaining,
            max(expected_path_length(tree_rows), 1.0),
        )

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return the anomaly score of each feature vector, in [0, 1].

        If a point outside a node's range had been in the training sample, the random split could
        have fallen in the gap and isolated it there. The expected path length accounts for that
        probability, so a point far outside the sampled range scores higher than one at the boundary.
        """
        tree = np.arange(len(self.cuts))
        points = vectors.astype(np.float32)[:, None]
        node = np.ones((len(vectors), len(tree)), np.int64)
        path_length = np.zeros(node.shape)
        reach_prob = np.ones(node.shape)
        while reach_prob.any():
            remaining = self.remaining[tree, node]
            is_internal = np.isnan(remaining)
            path_length += reach_prob * np.where(is_internal, 1.0, remaining)
            low = self.lows[tree, node]
            high = self.highs[tree, node]
            total_range = np.einsum("rtf->rt", high - low)
            extended_range = np.einsum(
                "rtf->rt", np.maximum(high, points) - np.minimum(low, points)
            )
            reach_prob *= (
                is_internal
                * total_range
                / np.maximum(extended_range, np.finfo(np.float32).tiny)
            )
            values = np.take_along_axis(vectors, self.features[tree, node], axis=1)
            node = np.where(
                is_internal, 2 * node + (values > self.cuts[tree, node]), node
            )
        return 2.0 ** (-path_length.mean(axis=1) / self.usual_path)


def expected_path_length(n_rows: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``n_rows`` rows."""
    return 2 * sum(1 / count for count in range(2, n_rows + 1))


def fails_base_rules(min_words: int, max_repeat_percent: int) -> Column:
    """Return a boolean column flagging texts too short or too repetitive to evaluate further."""
    n_words = col("n_words")
    return (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    trees: int = 100,
    tree_rows: int = 256,
    sample_rows: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Evaluate each document using the base rules and an anomaly score over its statistics.

    The forest is trained on at most ``sample_rows`` documents that pass the base rules and have
    ``quality`` 1. The threshold is chosen to maximise accuracy over *all* labelled documents.

    Null and empty texts have no words and fail the base rules. Long texts are not truncated. Each
    input row produces one output row, so duplicates are preserved and empty input gives empty
    output. With no positive examples, all scores are 0; with no negative examples, the forest
    rejects nothing. Columns other than ``doc_id`` and ``text`` are ignored.

    Returns:
        ``doc_id``, the statistics columns, ``base_failed``, ``anomaly_score`` and ``kept``.
    """
    stats_df = checkpoint_to_storage(
        with_statistics(documents.select("doc_id", "text")).drop("text")
    )
    base_failed = fails_base_rules(min_words, max_repeat_percent)
    features = array(*rate_features())
    labelled_df = checkpoint_to_storage(
        with_labels(stats_df.filter(~base_failed), labels)
    )

    positive_df = labelled_df.filter(col("quality") == 1).select(
        "doc_id", features.alias("measures")
    )
    sample = np.array(
        [row.measures for row in bounded_sample(positive_df, sample_rows, seed)]
    )
    score = lit(0.0)
    if len(sample):
        forest = Forest.grow(sample, trees, tree_rows, seed)
        score = make_vector_udf(documents.sparkSession, forest.scores)(features)

    score_bin = floor(col("anomaly_score") * SCORE_STEPS)
    threshold_bin = _calibrate_threshold(
        labelled_df.withColumn("anomaly_score", score), score_bin
    )
    scored_df = stats_df.withColumns(
        {"base_failed": base_failed, "anomaly_score": score}
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (score_bin < threshold_bin)
    )


def _calibrate_threshold(labelled_df: DataFrame, score_bin: Column) -> int:
    """Return the first score bin to reject, chosen to maximise accuracy.

    Ties resolve to the middle candidate. If no threshold improves accuracy, nothing is rejected.
    """
    gain = F.sum(1 - 2 * col("quality"))
    gains = np.zeros(SCORE_STEPS + 2, np.int64)
    for bin_index, bin_gain in labelled_df.groupBy(score_bin).agg(gain).collect():
        gains[bin_index] = bin_gain
    cumulative_gains = np.cumsum(gains[::-1])[::-1]
    best_bins = np.flatnonzero(cumulative_gains == cumulative_gains.max())
    return int(
        best_bins[len(best_bins) // 2] if cumulative_gains.max() > 0 else best_bins[-1]
    )
