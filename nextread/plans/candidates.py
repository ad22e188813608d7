"""Jobs that prepare the ranker's input from the candidates of two upstream retrievers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nextread.models.features import FeatureLayout
from nextread.models.trees import save_feature_names
from nextread.operators.candidates import (
    Eligibility,
    join_features,
    merge_max_scores,
    merge_shortlists,
    shortlist,
    shortlist_with_gaps,
)
from nextread.operators.groups import (
    group_sizes,
    groups_with_positive,
    split_users,
    thin_negatives,
)
from nextread.operators.joins import (
    PAIR_KEY,
    distinct_users,
    drop_users,
    keep_users,
    join_lookup,
    union_all,
)
from nextread.operators.ordering import add_running_aggregates, sum_before
from nextread.operators.splits import COHORTS, get_last_engaged
from nextread.operators.statistics import user_statistics
from nextread.session import run_concurrently
from nextread.settings import FULL_SETTINGS, Settings
from nextread.sources.inputs import Inputs
from nextread.sources.scratch import (
    materialize,
    materialize_result,
    resolve_output_dir,
    scratch_scope,
)
from nextread.sources.sinks import write_partitioned

UPSTREAM_SOURCES = ("main", "extra")

# The main retriever's ranks are assigned before filtering, the extra retriever's after.
_SHORTLIST_BUILDERS = {"main": shortlist_with_gaps, "extra": shortlist}


class UpstreamCandidates:
    """Candidate user-item pairs from the upstream ``sources``, for one ``cohort`` or both.

    All non-target users are treated as validation users here.
    """

    def __init__(
        self,
        inputs: Inputs,
        sources: Sequence[str] = UPSTREAM_SOURCES,
        cohort: str | None = None,
    ):
        if not sources or not set(sources) <= set(UPSTREAM_SOURCES):
            raise ValueError(f"sources must be among {UPSTREAM_SOURCES}, not {sources}")
        tables = {name: f"{name}_candidates" for name in sources}
        inputs.check("impressions", "target_users", *tables.values())
        self._inputs, self._cohort = inputs, cohort
        self.raw = {name: inputs.table(table) for name, table in tables.items()}
        if cohort:
            filter_cohort = {"test": keep_users, "val": drop_users}[cohort]
            self.raw = {
                name: filter_cohort(df, inputs.targets) for name, df in self.raw.items()
            }
        self._users = materialize(distinct_users(union_all(self.raw.values())), "users")
        self._log = keep_users(inputs.log, self._users)

    @property
    def rules(self) -> Eligibility:
        """Eligibility rules for these candidates, omitting inputs that the cohort doesn't need."""
        targets = self._inputs.targets
        holdout = get_last_engaged(
            self._log.filter(lit(self._cohort != "test")), targets
        )
        fresh_items = None if self._cohort == "val" else self._inputs.fresh
        return Eligibility(self._log, targets, holdout, fresh_items)

    def labelled(self) -> DataFrame:
        """Return all eligible pairs with their ``target`` and each source's ``score_<source>``."""
        return self.rules.keep(self._pairs()).drop("cohort")

    def blended(self, size: int) -> DataFrame:
        """Return the labelled union of the shortlists, with each source's score and rank."""
        flagged = materialize(self.rules.mark(self._pairs()), "candidates")
        return merge_shortlists(
            [
                _SHORTLIST_BUILDERS[name](
                    flagged, f"score_{name}", size, f"rank_{name}"
                )
                for name in self.raw
            ]
        )

    def featured(self, settings: Settings) -> tuple[DataFrame, FeatureLayout]:
        """Return blended candidates with user statistics and article metadata, plus the layout."""
        features_df = join_features(
            *run_concurrently(
                self._inputs.spark,
                lambda: materialize_result(
                    lambda: self.blended(settings.shortlist), "shortlists"
                ),
                lambda: materialize(user_statistics(self._log), "user-features"),
                lambda: self._inputs.items,
            )
        )
        return features_df, FeatureLayout.of(
            features_df, "embeddings", "e", settings.embedding_width
        )

    def _pairs(self) -> DataFrame:
        return merge_max_scores(
            **{f"score_{name}": df for name, df in self.raw.items()}
        )


def get_labelled_candidates(inputs: Inputs) -> DataFrame:
    """Return the main retriever's eligible validation pairs, with ``score`` and ``target``."""
    return (
        UpstreamCandidates(inputs, ["main"], "val")
        .labelled()
        .withColumnRenamed("score_main", "score")
    )


def filter_candidates(
    spark: SparkSession, input_dir: str, settings: Settings = FULL_SETTINGS
) -> DataFrame:
    """Keep each user's top eligible candidates from the main retriever, with their original ranks."""
    shortlisted = UpstreamCandidates(Inputs(spark, input_dir), ["main"]).blended(
        settings.shortlist
    )
    return shortlisted.selectExpr(
        *PAIR_KEY, "cohort", "score_main AS score", "rank_main AS rank", "target"
    )


def blend_candidates(
    spark: SparkSession, input_dir: str, settings: Settings = FULL_SETTINGS
) -> DataFrame:
    """Merge both retrievers' shortlists, keeping each retriever's score and rank."""
    return (
        UpstreamCandidates(Inputs(spark, input_dir))
        .blended(settings.shortlist)
        .drop("target")
    )


@scratch_scope()
def ranking_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = FULL_SETTINGS,
    sources: Sequence[str] = UPSTREAM_SOURCES,
) -> DataFrame:
    """Write the labelled candidates from ``sources`` with their features, partitioned by cohort."""
    features_df, _ = UpstreamCandidates(Inputs(spark, input_dir), sources).featured(
        settings
    )
    path = f"{resolve_output_dir(spark, output_dir)}/ranking_table"
    return write_partitioned(features_df, path, "cohort", COHORTS, "gzip")


def assemble_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = FULL_SETTINGS,
) -> DataFrame:
    """Assemble a numeric feature vector for each candidate and save the feature names."""
    features_df, layout = UpstreamCandidates(Inputs(spark, input_dir)).featured(
        settings
    )
    save_feature_names(spark, resolve_output_dir(spark, output_dir), layout.names)
    return features_df.select(*PAIR_KEY, "cohort", "target", layout.finite_values())


def candidate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each user's candidate group size, positive count and start offset in user id order."""
    groups = group_sizes(get_labelled_candidates(Inputs(spark, input_dir)))
    return add_running_aggregates(
        groups, ["user_id"], group_start=sum_before("group_size")
    )


def drop_unlabeled_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Keep only the candidates of users whose held-out article was retrieved."""
    labelled = materialize(
        get_labelled_candidates(Inputs(spark, input_dir)), "labelled"
    )
    return groups_with_positive(labelled)


def downsample_negatives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Downsample the labelled candidates to all positives and an exact fraction of the negatives."""
    return thin_negatives(get_labelled_candidates(Inputs(spark, input_dir)))


def split_ranker_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split the labelled candidates by user into training, tuning and evaluation sets."""
    labelled = materialize(
        get_labelled_candidates(Inputs(spark, input_dir)).drop("score"), "labelled"
    )
    return join_lookup(labelled, split_users(distinct_users(labelled)), "user_id")
