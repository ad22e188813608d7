"""Tree inference keeps only one batch in memory at a time."""

import numpy as np

from nextread.functions.matrices import to_vectors
from nextread.models.trees import Ranker, Tree
from tests.support import measure_peak_memory


def test_batch_features_are_freed_after_scoring():
    tree = Tree(0, ["f0"], [0.5], [True], [-1], [-2], [1.0, 2.0])
    ranker = Ranker(tuple(f"f{index}" for index in range(80)), (tree,))
    vectors = to_vectors(np.zeros((10_000, 80)))

    def score_batches():
        return sum(
            tree.predict(ranker.columns_of(vectors), 10_000).sum() for _ in range(100)
        )

    total_score, peak_bytes = measure_peak_memory(score_batches)
    assert total_score == 100 * 10_000
    assert peak_bytes < 2 * vectors.nbytes
