"""Loop-based reference implementation of LambdaRank. Rows must be sorted by user and item."""

import math

import numpy as np


def find_leaf(tree, row):
    node = 0
    while node >= 0:
        value = row[tree.features[node]]
        goes_left = (
            tree.missing_left[node]
            if math.isnan(value)
            else value <= tree.thresholds[node]
        )
        node = tree.left_child[node] if goes_left else tree.right_child[node]
    return -node - 1


def compute_positions(users, scores):
    positions = np.zeros(len(users), int)
    for user in np.unique(users):
        rows = sorted(np.flatnonzero(users == user), key=lambda row: -scores[row])
        positions[rows] = range(1, len(rows) + 1)
    return positions


def compute_gradients(users, targets, scores):
    discount = 1 / np.log2(1 + compute_positions(users, scores))
    gradient = np.zeros(len(users))
    hessian = np.zeros(len(users))
    for positive in np.flatnonzero(targets):
        same_user = users == users[positive]
        ideal_dcg = sum(
            1 / math.log2(2 + position) for position in range(targets[same_user].sum())
        )
        for negative in np.flatnonzero(same_user & (targets == 0)):
            misorder_prob = 1 / (1 + math.exp(scores[positive] - scores[negative]))
            delta_ndcg = abs(discount[positive] - discount[negative]) / ideal_dcg
            gradient[positive] += misorder_prob * delta_ndcg
            gradient[negative] -= misorder_prob * delta_ndcg
            hessian[positive] += misorder_prob * (1 - misorder_prob) * delta_ndcg
            hessian[negative] += misorder_prob * (1 - misorder_prob) * delta_ndcg
    return gradient, hessian


def compute_leaf_value(gradient, hessian):
    gradient_sum = gradient.sum()
    return (
        0.04
        * math.copysign(max(abs(gradient_sum) - 0.98, 0), gradient_sum)
        / (hessian.sum() + 7.84)
    )
