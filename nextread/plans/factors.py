"""Jobs that train ALS user and article factors and use them to retrieve candidates."""

from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from nextread.models.als import fit_factors, fold_in_users
from nextread.models.alternation import Alternation, Schedule
from nextread.models.factors import Factors
from nextread.models.least_squares import Ridge
from nextread.operators.candidates import (
    Eligibility,
    filter_fresh_unseen,
    rank_with_gaps,
)
from nextread.operators.confidence import build_interaction_matrix
from nextread.operators.joins import (
    PAIR_KEY,
    distinct_users,
    keep_users,
    union_with_label,
)
from nextread.operators.lists import build_top_lists
from nextread.operators.profiles import build_content_vectors
from nextread.operators.splits import COHORTS
from nextread.operators.vector_search import VectorSearch
from nextread.plans.splits import build_holdout_and_history
from nextread.session import run_concurrently
from nextread.settings import FULL_SETTINGS, FactorSettings, Settings
from nextread.sources.inputs import Inputs, require_completion_markers
from nextread.sources.scratch import materialize, resolve_output_dir, scratch_scope
from nextread.sources.sinks import (
    read_report,
    create_small_table,
    write_lists,
    write_partitioned,
    write_report,
)
from nextread.sources.stages import StageStore

# L2 regularization for the jobs that initialize item factors from content embeddings.
CONTENT_RIDGE = Ridge(flat=0.01)


def build_holdout_and_matrix(
    inputs: Inputs, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return the validation holdout and the confidence matrix that excludes it, both materialized."""
    holdout, history = build_holdout_and_history(inputs, settings)
    return holdout, materialize(
        build_interaction_matrix(history, inputs.last_seq), "matrix"
    )


def vector_search(k: int, settings: Settings) -> VectorSearch:
    """Create a vector search for each user's top ``k`` articles."""
    return VectorSearch(k, index=settings.index)


def save_factors(factors: Factors, settings: FactorSettings, folder: str) -> Factors:
    """Save factors and their training hyperparameters to ``<folder>/factors``."""
    saved_factors = factors.save(f"{folder}/factors")
    write_report(factors.users.sparkSession, f"{folder}/factors", **asdict(settings))
    return saved_factors


def load_factors(spark: SparkSession, path: str) -> tuple[Factors, FactorSettings]:
    """Load the factors and hyperparameters written by ``save_factors``; raise if they are incomplete."""
    require_completion_markers(spark, path, "_report.json")
    return Factors.load(spark, path), FactorSettings(**read_report(spark, path))


@scratch_scope()
def train_factors(matrix: DataFrame, settings: FactorSettings, folder: str) -> Factors:
    """Train factors on a materialized matrix and save them to ``<folder>/factors``."""
    return save_factors(fit_factors(matrix, settings), settings, folder)


def confidence_matrix(
    spark: SparkSession, input_dir: str, settings: Settings = FULL_SETTINGS
) -> DataFrame:
    """Build the recency-weighted user-item matrix, excluding held-out pairs."""
    inputs = Inputs(spark, input_dir)
    _, history = build_holdout_and_history(inputs, settings)
    return build_interaction_matrix(history, inputs.last_seq)


@scratch_scope()
def als_factors(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = FULL_SETTINGS,
) -> DataFrame:
    """Factorize the confidence matrix and save the vectors keyed by their original IDs."""
    _, matrix = build_holdout_and_matrix(Inputs(spark, input_dir), settings)
    factors = train_factors(matrix, settings.als, resolve_output_dir(spark, output_dir))
    columns = ("id", "factors")
    return union_with_label(
        "kind", user=factors.users.toDF(*columns), item=factors.items.toDF(*columns)
    )


@scratch_scope()
def als_candidates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = FULL_SETTINGS,
) -> DataFrame:
    """Train factors and retrieve unseen candidates for validation and target users."""
    inputs = Inputs(spark, input_dir)
    folder = resolve_output_dir(spark, output_dir)
    holdout, matrix = build_holdout_and_matrix(inputs, settings)
    factors, eligibility = run_concurrently(
        spark,
        lambda: fit_factors(matrix, settings.als),
        lambda: Eligibility(inputs.log, inputs.targets, holdout, inputs.fresh).stored(),
    )

    def retrieve_candidates() -> DataFrame:
        search = vector_search(settings.retrieved, settings)
        retrieved = factors.recommend(eligibility.users(), matrix, search)
        candidates = rank_with_gaps(eligibility.keep_listed(retrieved), "als").drop(
            "target"
        )
        return write_partitioned(
            candidates, f"{folder}/als_candidates", "cohort", COHORTS, "zstd"
        )

    return run_concurrently(
        spark, retrieve_candidates, partial(save_factors, factors, settings.als, folder)
    )[0]


@scratch_scope()
def als_top_lists(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = FULL_SETTINGS,
) -> DataFrame:
    """Train ALS on the full log and write recommendations for target users, without reranking."""
    inputs = Inputs(spark, input_dir)
    folder = resolve_output_dir(spark, output_dir)
    matrix = materialize(
        build_interaction_matrix(inputs.log, inputs.last_seq), "matrix"
    )
    factors = train_factors(matrix, settings.als, folder)
    search = vector_search(settings.retrieved, settings)
    retrieved = factors.recommend(inputs.targets, matrix, search)
    eligible = filter_fresh_unseen(
        retrieved, keep_users(inputs.log, inputs.targets), inputs.fresh
    )
    return write_lists(build_top_lists(eligible, settings.list_length), folder)


@scratch_scope()
def als_rank_search(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = FULL_SETTINGS,
    sizes: tuple[int, ...] = (8, 16, 32, 64),
) -> DataFrame:
    """Grid-search the ALS rank over ``sizes`` and save the model with the highest holdout recall."""
    holdout, matrix = build_holdout_and_matrix(Inputs(spark, input_dir), settings)

    def run_trial(rank: int) -> tuple[int, Factors]:
        factors = fit_factors(matrix, replace(settings.als, factors=rank))
        retrieved = factors.recommend(
            holdout, matrix, vector_search(settings.shortlist, settings)
        )
        return retrieved.join(holdout, PAIR_KEY, "left_semi").count(), factors

    eval_holdout = keep_users(holdout, distinct_users(matrix))
    num_users, *results = run_concurrently(
        spark, eval_holdout.count, *[partial(run_trial, rank) for rank in sizes]
    )
    trials = dict(zip(sizes, results, strict=True))
    best_rank = max(trials, key=lambda rank: (trials[rank][0], -rank))
    folder = resolve_output_dir(spark, output_dir)
    save_factors(trials[best_rank][1], replace(settings.als, factors=best_rank), folder)
    rows = [
        {"factors": rank, "users": num_users, "hits": hits}
        for rank, (hits, _) in trials.items()
    ]
    return create_small_table(
        spark, rows, "factors int, users bigint, hits bigint"
    ).withColumns(
        {"recall": try_divide("hits", "users"), "best": col("factors") == best_rank}
    )


@scratch_scope()
def als_warm_start(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = FULL_SETTINGS,
    min_gain: float = 0.01,
) -> DataFrame:
    """Warm-start ALS from content embeddings, train with early stopping and return the loss per iteration."""
    inputs = Inputs(spark, input_dir)
    folder = resolve_output_dir(spark, output_dir)
    dim = settings.embedding_width
    schedule = Schedule(settings.als.rounds, min_gain)
    versions = inputs.versions("impressions", "item_meta")
    checkpoint_dir = StageStore(spark, f"{folder}/stages").path("warm_start", versions)
    matrix = materialize(
        build_interaction_matrix(inputs.log, inputs.last_seq), "matrix"
    )
    initial_factors = build_content_vectors(inputs.items, dim)
    factors, losses = Alternation(matrix, dim, CONTENT_RIDGE).run(
        initial_factors, schedule, checkpoint_dir
    )
    factors.save(f"{folder}/factors")
    rows = [
        {"round": iteration, "loss": loss} for iteration, loss in enumerate(losses, 1)
    ]
    return create_small_table(spark, rows, "round int, loss double")


def als_fold_in_users(
    spark: SparkSession, input_dir: str, settings: Settings = FULL_SETTINGS
) -> DataFrame:
    """Solve for target users' vectors against fixed content vectors, without retraining."""
    inputs = Inputs(spark, input_dir)
    dim = settings.embedding_width
    matrix = build_interaction_matrix(
        keep_users(inputs.log, inputs.targets), inputs.last_seq
    )
    user_factors = fold_in_users(
        matrix, build_content_vectors(inputs.items, dim), dim, CONTENT_RIDGE
    )
    return user_factors.selectExpr("user_id", "pairs AS items", "vector AS factors")
