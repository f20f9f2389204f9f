"""Test that errata compare metrics numerically and cast to string only for changed entities."""

from pyspark.sql.functions import lit

from examtally.plans.versions import build_export_errata
from tests.tables import collect_sorted_rows
from tests.test_export_contents import publish_report
from tests.test_releases import make_schools_report


def test_metrics_are_cast_to_string_only_after_joining_releases(
    spark, tmp_path, plan_of
):
    for absent in (1, 2):
        export = publish_report(
            make_schools_report(spark, 3).withColumn("absent", lit(absent)), tmp_path
        )
    errata_df = build_export_errata(export, [2024])
    plan_above_join, _, plan_below_join = plan_of(errata_df).partition("FullOuter")
    assert (
        "prez as string" in plan_above_join and "prez as string" not in plan_below_join
    )
    assert (
        collect_sorted_rows(errata_df, "field", "old_value", "new_value")
        == [("abs", "1", "2")] * 3
    )
