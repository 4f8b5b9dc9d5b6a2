"""Tests for I/O amplification in large jobs: bytes shuffled, spilled and written per input byte."""

import pytest

from tallyhouse import session
from tallyhouse.learning import jobs as learning
from tallyhouse.model import PURCHASED_AT


def test_delivery_models_and_open_order_scoring_share_features(traffic):
    assert traffic(learning.score_open_orders) < 3


def test_recommender_shuffles_only_top_k_candidates(traffic):
    assert traffic(learning.recommend_products) < 4
