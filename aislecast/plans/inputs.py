"""Input tables and the intermediate DataFrames shared across queries."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from aislecast.operators.actions import ActionSpace, repartition_contexts
from aislecast.operators.encoding import summarise_series
from aislecast.operators.features import (
    build_feature_frame,
    next_week_contexts,
    add_offer_features,
    add_panel_features,
    add_promo_flags,
)
from aislecast.operators.landing import build_panel, is_valid
from aislecast.operators.lookups import resolve_products, resolve_stores
from aislecast.operators.patterns import HistoryProfile, profile_history
from aislecast.operators.scenarios import Scenarios
from aislecast.operators.split import TimeCutoff, max_epoch_day, time_cutoff
from aislecast.schemas import FLAGS, INPUT_TABLES, KEY, SERIES
from aislecast.settings import STANDARD_POLICY
from aislecast.sources.formats import scan_parquet
from aislecast.sources.scratch import materialize
from aislecast.sources.workbooks import read_workbooks


@dataclass
class Inputs:
    """Lazy loader for the tables in ``folder``. Only the tables a query accesses need to exist."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return scan_parquet(self.spark, self.path(name), INPUT_TABLES[name])

    @cached_property
    def workbooks(self) -> DataFrame:
        return read_workbooks(self.spark, self.path("workbooks"), "parquet")

    @cached_property
    def transactions(self) -> DataFrame:
        """Transactions cast to the declared schema but not yet validated."""
        return self.table("weekly_tx")

    @cached_property
    def panel(self) -> DataFrame:
        return build_panel(self.transactions)

    @cached_property
    def stores(self) -> DataFrame:
        return resolve_stores(self.table("store_lookup"))

    @cached_property
    def products(self) -> DataFrame:
        return resolve_products(self.table("product_lookup"))

    @cached_property
    def features(self) -> DataFrame:
        """The feature frame without store and product columns."""
        return add_panel_features(self.panel)

    @cached_property
    def frame(self) -> DataFrame:
        return build_feature_frame(self.panel, self.stores, self.products)

    @cached_property
    def panel_keys(self) -> DataFrame:
        """The distinct panel keys, computed without resolving the latest version of each row."""
        return self.transactions.filter(is_valid()).select(*KEY).distinct()

    @cached_property
    def cut(self) -> TimeCutoff:
        return time_cutoff(self.panel_keys)

    @cached_property
    def series(self) -> DataFrame:
        return summarise_series(self.panel, self.stores, self.products, self.cut)

    @cached_property
    def offers(self) -> DataFrame:
        """The formula scorer's inputs, materialized once for the cutoff, promotion patterns and contexts."""
        projected_df = materialize(
            self.features.select(
                *KEY, "units", "price", "base_price", *FLAGS, "units_roll_4"
            )
        )
        return add_promo_flags(add_offer_features(projected_df))

    @cached_property
    def profile(self) -> HistoryProfile:
        return profile_history(self.offers)

    @cached_property
    def holdout(self) -> DataFrame:
        return self.offers.filter(self.profile.cut.is_holdout)

    @cached_property
    def contexts(self) -> DataFrame:
        """The holdout rows to score, partitioned by series to avoid shuffling their candidates."""
        return repartition_contexts(
            self.holdout, max_default_candidates(self.profile), SERIES
        )

    @cached_property
    def actions(self) -> ActionSpace:
        """The action space built from the default price grid and penalties and the historical promotion patterns."""
        return ActionSpace.of(self.profile.patterns)

    @cached_property
    def scenarios(self) -> Scenarios:
        return Scenarios.load(self.table("policy_configs"))

    @cached_property
    def next_week(self) -> DataFrame:
        """The decision contexts for the next week."""
        return next_week_contexts(
            self.panel, max_epoch_day(self.transactions.filter(is_valid()))
        )


def max_default_candidates(profile: HistoryProfile) -> int:
    """Return an upper bound on the number of holdout candidates under the default price grid."""
    return (
        profile.holdout_rows
        * len(STANDARD_POLICY.price_multipliers)
        * len(profile.patterns)
    )
