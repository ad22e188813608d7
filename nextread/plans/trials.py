"""Training jobs with small models, for trial runs on a single machine.

Each wraps the job of the same name, defaulting to ``QUICK_SETTINGS`` instead of ``FULL_SETTINGS``.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from nextread.plans import factors, features, handovers, ranking, recommender
from nextread.settings import QUICK_SETTINGS


def _with_quick_settings(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    @wraps(job)
    def wrapper(
        spark: SparkSession, input_dir: str, *args: str, **kwargs: object
    ) -> DataFrame:
        return job(spark, input_dir, *args, **{"settings": QUICK_SETTINGS} | kwargs)

    return wrapper


als_factors = _with_quick_settings(factors.als_factors)
als_candidates = _with_quick_settings(factors.als_candidates)
als_top_lists = _with_quick_settings(factors.als_top_lists)
als_rank_search = _with_quick_settings(factors.als_rank_search)
item_features = _with_quick_settings(features.item_features)
fit_ranker = _with_quick_settings(ranking.fit_ranker)
ranker_early_stopping = _with_quick_settings(ranking.ranker_early_stopping)
train_and_evaluate_ranker = _with_quick_settings(ranking.train_and_evaluate_ranker)
ranker_downsampled = _with_quick_settings(ranking.ranker_downsampled)
recommend_next_items = _with_quick_settings(recommender.recommend_next_items)
recommend_next_items_blended = _with_quick_settings(
    recommender.recommend_next_items_blended
)
recommend_with_remote_replies = _with_quick_settings(
    recommender.recommend_with_remote_replies
)
backtest_recommender = _with_quick_settings(recommender.backtest_recommender)
retrain_on_new_impressions = _with_quick_settings(
    recommender.retrain_on_new_impressions
)
publish_with_own_ranker = _with_quick_settings(handovers.publish_with_own_ranker)
publish_from_copied_run = _with_quick_settings(handovers.publish_from_copied_run)
refresh_item_features = _with_quick_settings(handovers.refresh_item_features)
