"""Test that loads avoid unnecessary full-table shuffles and recomputation."""

from examtally.operators.dedupe import split_duplicates
from tests.metering import collect_shuffles
from tests.tables import collect_sorted_rows


def test_shuffles_only_potential_duplicates_when_keys_cannot_be_broadcast(
    spark, as_if_large
):
    df = spark.range(5000).selectExpr(
        "id", "nullif(id % 4990, 77) AS key", "id * 2 AS mark"
    )
    deduplicated_df, rejected_df = split_duplicates(df, ["key"], ["id"])
    assert collect_sorted_rows(rejected_df, "id") == list(zip([77, *range(4990, 5000)]))
    assert collect_sorted_rows(deduplicated_df, "id") == [
        (row_id,) for row_id in range(4990) if row_id != 77
    ]
    for output_df in (deduplicated_df, rejected_df):
        assert (
            sum(
                shuffle.rows
                for shuffle in collect_shuffles(output_df)
                if "mark" in shuffle.columns
            )
            < 50
        )
