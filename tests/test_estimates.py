"""Test that sketch and bootstrap estimates stay within their documented error bounds."""

import numpy as np
import pytest

from aislecast.operators.quality import approx_weekly_coverage
from aislecast.plans import accuracy, accuracy_sql, quality, quality_sql
from aislecast.sources.scratch import materialize
from tests.support import run_cases_in_parallel, run_sql, values


@pytest.mark.parametrize(
    ("query", "definition", "column"),
    [
        (accuracy.approx_discount_quantiles, accuracy_sql.PAST_DISCOUNTS, "discount"),
        (accuracy.approx_error_quantiles, accuracy_sql.TRAILING_MEAN_ERRORS, "mae"),
    ],
    ids=["discounts", "errors"],
)
def test_quantile_rank_error_is_within_half_a_percent(
    spark, query, definition, column, medium_dir, messy_dir, empty_dir
):
    def check_quantiles(data_dir):
        exact_pdf = run_sql(definition, data_dir).to_pandas()
        groups = {
            key: group[column] for key, group in exact_pdf.groupby(exact_pdf.columns[0])
        }
        for key, count, *estimates in query(spark, data_dir).collect():
            observed = groups.pop(key)
            assert count == len(observed) and estimates == sorted(estimates)
            for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
                assert (observed < estimate - 1e-9).mean() <= quantile + 0.005
                assert (observed <= estimate + 1e-9).mean() >= quantile - 0.005
        assert not groups

    run_cases_in_parallel(spark, check_quantiles, [medium_dir, messy_dir, empty_dir])


def test_weekly_coverage_approximates_exact_counts(
    spark, medium_dir, messy_dir, empty_dir
):
    def check_coverage(data_dir):
        exact_rows = run_sql(quality_sql.EXACT_WEEKLY_COVERAGE, data_dir).to_pylist()
        exact_by_week = {row.pop("week_end_date"): row for row in exact_rows}
        for row in quality.approx_weekly_coverage(spark, data_dir).collect():
            counts = exact_by_week.pop(row.week_end_date)
            assert row.n_rows == counts["n_rows"]
            assert {name: row[name] for name in counts} == pytest.approx(
                counts, rel=0.05, abs=2
            )
        assert not exact_by_week

    run_cases_in_parallel(spark, check_coverage, [medium_dir, messy_dir, empty_dir])


def test_coverage_estimates_are_invariant_to_duplicates_and_partitioning(spark):
    sales_df = materialize(
        spark.range(9000, numPartitions=1).selectExpr(
            "date_add(DATE '2021-01-02', int(id % 3) * 7) AS week_end_date",
            "id DIV 2 AS store_num",
            "id % 2500 AS upc",
        )
    )
    duplicated_df = materialize(
        sales_df.union(sales_df.repartition(5)).union(sales_df.where("upc < 99"))
    ).repartition(7)
    baseline, with_duplicates = run_cases_in_parallel(
        spark,
        lambda df: values(approx_weekly_coverage(df).drop("n_rows")),
        [sales_df, duplicated_df],
    )
    assert baseline == with_duplicates
    assert baseline[-1][1:] == pytest.approx((3000, 2500, 4500, 9000), rel=0.05)


def test_bootstrap_interval_half_width_is_about_two_standard_errors(spark, medium_dir):
    row_errors = run_sql(accuracy_sql.TRAILING_MEAN_ERRORS, medium_dir)
    intervals = accuracy.metric_confidence_interval(spark, medium_dir).collect()
    assert sorted(row.metric for row in intervals) == ["mae", "smape"]
    for row in intervals:
        errors = row_errors[row.metric].to_numpy()
        standard_error = errors.std() / np.sqrt(len(errors))
        assert (row.test_rows, row.estimate) == (
            len(errors),
            pytest.approx(errors.mean()),
        )
        assert (row.estimate - row.ci_low) / standard_error == pytest.approx(
            1.96, abs=0.6
        )
        assert (row.ci_high - row.estimate) / standard_error == pytest.approx(
            1.96, abs=0.6
        )


def test_bootstrap_handles_outliers_and_returns_empty_without_holdout(
    spark, messy_dir, one_week_dir
):
    intervals = accuracy.metric_confidence_interval(spark, messy_dir).collect()
    assert [row.ci_low < row.estimate < row.ci_high for row in intervals] == [
        True,
        True,
    ]
    assert accuracy.metric_confidence_interval(spark, one_week_dir).isEmpty()
