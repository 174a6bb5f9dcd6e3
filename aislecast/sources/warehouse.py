"""Warehouse directory layout. Jobs exchange data only through these tables."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from aislecast.schemas import (
    KEY,
    MARGIN_RECOMMENDATIONS,
    METRICS,
    RECOMMENDATIONS,
    SERIES,
    SERIES_KEY,
    WEEK,
    Schema,
)
from aislecast.sources.scratch import scratch_path
from aislecast.sources.tables import CsvTable, Export, Table
from aislecast.sources.versions import VersionStore

# The streaming jobs' tables and the key that each micro-batch upserts on.
LIVE_KEYS = {
    "feed": KEY,
    "transactions": KEY,
    "history": SERIES_KEY,
    "stores": ("store_id",),
    "weekly_totals": (WEEK,),
    "forecast_error": (WEEK,),
    "recent_rows": SERIES,
    "recommendations": SERIES,
}


@dataclass(frozen=True)
class Warehouse:
    """Provides access to the tables, models and reports under the ``root`` directory."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty warehouse in the session's shared scratch directory."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> VersionStore:
        return VersionStore(self.spark, self.path(name))

    def table(self, name: str, key: tuple[str, ...] = ()) -> Table:
        return Table(self.spark, self.path(name), key)

    def csv(self, name: str, schema: Schema) -> CsvTable:
        return CsvTable(self.spark, self.path(name), schema)

    def export(self, name: str, csv_schema: Schema | None = None) -> Export:
        return Export(
            self.spark,
            self.path(f"exports/{name}"),
            self.path(f"archive/{name}"),
            csv_schema,
        )

    def published(self, name: str) -> Table | CsvTable:
        """Look up a published Parquet or CSV table by name, using the schema it was written with."""
        if name == "metrics":
            return self.metrics
        csv_schema = self.versions(name).current().note.get("csv_schema")
        return self.csv(name, csv_schema) if csv_schema else self.table(name)

    def extracted(self, name: str) -> Table:
        """Return a typed but unvalidated staging table: 'transactions', 'stores', 'products' or 'text_export'."""
        return self.table(f"extracted/{name}")

    def quarantine(self, name: str, key: tuple[str, ...] = ()) -> Table:
        """Return a table of rejected input records and their rejection reasons."""
        return self.table(f"quarantine/{name}", key)

    def live(self, name: str) -> Table:
        """Return a table maintained by a streaming job."""
        return self.table(f"live/{name}", LIVE_KEYS[name])

    def report(self, name: str) -> Table:
        return self.table(f"reports/{name}")

    @property
    def transactions(self) -> Table:
        """Validated transactions, with one row per week, store and product."""
        return self.table("transactions", KEY)

    @property
    def stores(self) -> Table:
        return self.table("stores")

    @property
    def products(self) -> Table:
        return self.table("products")

    @property
    def frame(self) -> Table:
        """Transactions enriched with store, product and derived columns."""
        return self.table("frame", KEY)

    @property
    def models(self) -> VersionStore:
        """All saved models, each identified by its version name."""
        return self.versions("models")

    @property
    def serving(self) -> VersionStore:
        """The versioned pointer to the serving model."""
        return self.versions("serving")

    @property
    def forecasts(self) -> Table:
        return self.table("forecasts")

    def metrics_of(self, model_version: str) -> CsvTable:
        """Return the holdout error metrics stored with a saved model."""
        return self.csv(f"models/{model_version}/metrics", METRICS)

    @property
    def metrics(self) -> CsvTable:
        """Error metrics for whichever model is currently serving, or for the caller's scorer if there is none."""
        serving = self.serving.latest()
        return (
            self.metrics_of(serving.note["model"])
            if serving
            else self.csv("metrics", METRICS)
        )

    @property
    def recommendations(self) -> CsvTable:
        """Recommended actions for the holdout weeks."""
        return self.csv("recommendations", RECOMMENDATIONS)

    @property
    def margin_recommendations(self) -> CsvTable:
        """Recommended actions for the holdout weeks, optimized for predicted margin."""
        return self.csv("margin_recommendations", MARGIN_RECOMMENDATIONS)

    @property
    def weekly_runs(self) -> Table:
        """Decisions from each weekly run, keyed by the Monday of its feed week."""
        return self.table("weekly_runs", ("feed_week",))

    @property
    def weekly_recommendations(self) -> Table:
        """Actions recommended ahead of each week; an upsert replaces whole weeks."""
        return self.table("weekly_recommendations", (WEEK,))

    @property
    def sorted_export(self) -> Export:
        return self.export("sorted_transactions")

    @property
    def buyer_export(self) -> Export:
        return self.export(
            "recommendations",
            {**RECOMMENDATIONS, "store_name": "string", "description": "string"},
        )
