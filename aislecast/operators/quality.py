"""Data quality checks on ingested data: control totals, duplicate and unmatched keys, gaps and outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislecast.operators.features import add_quality_ratios
from aislecast.operators.history import series_window
from aislecast.operators.keys import join_key_aggregates
from aislecast.operators.landing import nullify_non_finite_amounts
from aislecast.schemas import KEY, MEASURES, SERIES, WEEK

# Relative standard error for approx_count_distinct; each sketch takes 13 KB at this value.
SKETCH_ERROR = 0.01


def ingest_counts(
    transactions: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row of exact control totals for reconciling a load with its source."""
    series_stats = transactions.groupBy(*SERIES).agg(
        F.count("*").alias("rows"),
        F.min(WEEK).alias("first_week"),
        F.max(WEEK).alias("last_week"),
    )
    totals = series_stats.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("tx_rows"),
        F.count_distinct("store_num").alias("tx_stores"),
        F.count_distinct("upc").alias("tx_products"),
        F.count("*").alias("tx_series"),
        F.min("first_week").alias("first_week"),
        F.max("last_week").alias("last_week"),
    )
    return totals.select(
        "tx_rows",
        stores.agg(F.count_distinct("store_id")).scalar().alias("stores"),
        products.agg(F.count_distinct("upc")).scalar().alias("products"),
        *totals.columns[1:],
    )


def find_duplicate_keys(transactions: DataFrame) -> DataFrame:
    """Find duplicate keys with a non-null week. One version indicates exact duplicates; more indicate corrections."""
    versions = (
        nullify_non_finite_amounts(transactions)
        .filter(F.col(WEEK).isNotNull())
        .groupBy(*KEY, *MEASURES)
        .agg(
            F.count("*").alias("copies"),
            F.min("src_row").alias("first"),
            F.max("src_row").alias("last"),
        )
    )
    key_counts = versions.groupBy(*KEY).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min("first").alias("first_src_row"),
        F.max("last").alias("last_src_row"),
    )
    return key_counts.filter(F.col("copies") > 1)


def find_conflicting_labels(
    listings: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Find ids with conflicting non-null values for an attribute, collecting the values as strings in ``labels``."""
    string_values = listings.select(
        F.col(key).alias("id"), *[F.col(name).cast("string") for name in attributes]
    )
    labels = (
        string_values.unpivot("id", list(attributes), "attribute", "label")
        .dropna()
        .distinct()
    )
    label_counts = labels.groupBy("id", "attribute").agg(
        F.count("*").alias("n_labels"),
        F.sort_array(F.collect_list("label")).alias("labels"),
    )
    return label_counts.filter(F.col("n_labels") > 1)


def find_unmatched_keys(
    transactions: DataFrame, tx_key: str, lookup: DataFrame, lookup_key: str
) -> DataFrame:
    """Find ids that appear only in the transactions ('unlisted') or only in the lookup table ('unsold')."""
    tx_counts = transactions.groupBy(F.col(tx_key).alias("id")).agg(
        F.count("*").alias("tx_rows")
    )
    lookup_counts = lookup.groupBy(F.col(lookup_key).alias("id")).agg(
        F.count("*").alias("lookup_rows")
    )
    problem = F.when(F.col("lookup_rows").isNull(), "unlisted").when(
        F.col("tx_rows").isNull(), "unsold"
    )
    joined = tx_counts.join(lookup_counts, "id", "full").select(
        "id", problem.alias("problem"), "tx_rows", "lookup_rows"
    )
    return joined.dropna(subset=["id", "problem"]).fillna(0)


def find_duplicate_uploads(workbooks: DataFrame) -> DataFrame:
    """Find duplicate workbooks by content hash, with the first upload's id in ``copy_of``. Content is not shuffled."""
    digests = workbooks.select("workbook_id", F.sha2("content", 256).alias("digest"))
    originals = digests.groupBy("digest").agg(
        F.min("workbook_id").alias("copy_of"), F.count("*").alias("uploads")
    )
    duplicates = join_key_aggregates(
        digests, originals.filter(F.col("uploads") > 1), "digest"
    )
    return duplicates.filter(F.col("copy_of") < F.col("workbook_id")).select(
        "workbook_id", "copy_of"
    )


def series_coverage(panel: DataFrame) -> DataFrame:
    """Summarise each series' date range, gaps longer than seven days and longest run of rows without a gap."""
    window = series_window()
    intervals = panel.select(
        *KEY,
        F.datediff(WEEK, F.lag(WEEK).over(window)).alias("step"),
        F.row_number().over(window).alias("row"),
    )
    is_after_gap = F.col("step") > 7
    run_start = F.max(F.when(is_after_gap, F.col("row")).otherwise(1)).over(window)
    return (
        intervals.withColumn("run", F.col("row") - run_start + 1)
        .groupBy(*SERIES)
        .agg(
            F.count("*").alias("n_rows"),
            F.min(WEEK).alias("first_week"),
            F.max(WEEK).alias("last_week"),
            F.count_if(is_after_gap).alias("gaps"),
            F.max("step").alias("longest_step"),
            F.max("run").cast("bigint").alias("longest_run"),
        )
    )


def quality_ratio_report(panel: DataFrame) -> DataFrame:
    """Report each store's mean quality ratios and the number of rows with inconsistent counts."""
    return (
        add_quality_ratios(panel)
        .groupBy("store_num")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("units_per_visit").alias("mean_units_per_visit"),
            F.avg("visits_per_hh").alias("mean_visits_per_hh"),
            (
                F.count("*") - F.count_if((F.col("visits") > 0) & (F.col("hhs") > 0))
            ).alias("no_divisor"),
            F.count_if(F.col("visits") > F.col("units")).alias("visits_over_units"),
            F.count_if(F.col("hhs") > F.col("visits")).alias("hhs_over_visits"),
        )
    )


def find_price_outliers(panel: DataFrame, factor: float = 3.0) -> DataFrame:
    """Find prices and base prices that are non-positive or more than ``factor`` times above or below ``usual_price``.

    ``usual_price`` is the series' median positive base price. Candidate prices are multiples of the base price, so
    a data entry error would propagate to the recommended price.
    """
    median_price = F.median(F.when(F.col("base_price") > 0, F.col("base_price"))).over(
        Window.partitionBy(*SERIES)
    )
    prices = panel.withColumn("usual_price", median_price).unpivot(
        [*KEY, "usual_price"], ["price", "base_price"], "price_column", "amount"
    )
    problem = (
        F.when(F.col("amount") <= 0, "not_positive")
        .when(F.col("amount") > F.col("usual_price") * factor, "too_high")
        .when(F.col("amount") * factor < F.col("usual_price"), "too_low")
    )
    flagged = prices.select(
        *KEY, "price_column", "amount", "usual_price", problem.alias("problem")
    )
    return flagged.filter(F.col("problem").isNotNull())


def approx_weekly_coverage(transactions: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative counts of stores, products and series to help detect missing loads.

    Weekly distinct counts use HyperLogLog sketches, which depend only on the set of values and ignore duplicates.
    Cumulative counts sum stores and series by first-seen date, over one row per date.
    """
    dated = transactions.filter(F.col(WEEK).isNotNull())
    weekly_counts = dated.groupBy(WEEK).agg(
        F.count("*").alias("n_rows"),
        F.approx_count_distinct("store_num", SKETCH_ERROR).alias("stores"),
        F.approx_count_distinct("upc", SKETCH_ERROR).alias("products"),
    )
    new_series = (
        dated.groupBy(*SERIES)
        .agg(F.min(WEEK).alias(WEEK))
        .groupBy("store_num", WEEK)
        .count()
    )
    is_new_store = F.col("store_num").isNotNull() & (
        F.row_number().over(Window.partitionBy("store_num").orderBy(WEEK)) == 1
    )
    first_seen_counts = (
        new_series.withColumn("opens", is_new_store)
        .groupBy(WEEK)
        .agg(
            F.count_if("opens").alias("stores_so_far"),
            F.sum("count").alias("series_so_far"),
        )
    )
    return weekly_counts.join(first_seen_counts, WEEK, "left").withColumns(
        {
            name: F.sum(name).over(Window.orderBy(WEEK))
            for name in ("stores_so_far", "series_so_far")
        }
    )
