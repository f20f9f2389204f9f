"""End-to-end tests that run each CLI command on input tables and check the saved output."""

import pytest

from examtally.llm.__main__ import main
from tests.llm.corpus import to_multiset, documents
from tests.llm.test_prefix_trie import make_turns_df


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    # The token is a dummy value, not a real credential.
    documents(spark, [(1, "token=made-up")]).write.parquet(
        str(data_dir / "documents.parquet")
    )
    page_rows = [(1, "https://example.org/a/", "<p>")]
    pages_df = spark.createDataFrame(page_rows, "page_id long, url string, html string")
    pages_df.write.parquet(str(data_dir / "pages.parquet"))
    # The conversation is also synthetic.
    make_turns_df(spark, [(1, 0, "user", "Hi")]).write.parquet(
        str(data_dir / "conversations.parquet")
    )
    (data_dir / "blocked.txt").write_text("http://www.example.org/a\n")
    (data_dir / "recipe.json").write_text(
        '{"total_tokens": 3, "weights": {"lang": {"en": 2}}}'
    )
    return data_dir


@pytest.mark.parametrize(
    "command, column, value",
    [
        (["query", "repetition_rules"], "n_words", 1),
        (["drop-repetitive"], "count(*)", 0),
        (["drop-copies"], "doc_id", 1),
        (["mask"], "text", "token=made-up"),
        (["mix", "--recipe", "{}/recipe.json"], "count(text)", 3),
        (["redact", "--ledger", "{}/ledger"], "text", "[REDACTED]"),
        (["judge-urls", "--blocklist", "{}/blocked.txt"], "verdict", "block"),
        (["merge-prefixes"], "max(text)", "Hi"),
        (["match-tokens"], "max(n_docs)", 1),
        (["archive", "--output", "{}/archive"], "payload_bytes", 3),
        (["tokenize", "--output", "{}/tokens"], "n_tokens", 6),
        (["pack"], "length(ids)", 4 * 6),
    ],
)
def test_command_saves_expected_output(spark, data, tmp_path, command, column, value):
    output_path = str(tmp_path / "result")
    main(
        [
            *(arg.format(data) for arg in command),
            "--data",
            str(data),
            "--save",
            output_path,
        ]
    )
    assert to_multiset(
        spark.read.parquet(output_path).selectExpr(column)
    ) == to_multiset([[value]])


def test_archive_index_and_fetch_round_trip(spark, data, tmp_path):
    main(["archive", "--data", str(data), "--output", str(tmp_path / "crawl")])
    path_args = [
        "--records",
        str(tmp_path / "crawl/records"),
        "--archive",
        str(tmp_path / "own"),
    ]
    main(["index", *path_args])
    main(
        [
            "fetch",
            *path_args,
            "--where",
            "url LIKE '%/a/'",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "result")).select("payload")
    ) == to_multiset([[b"<p>"]])


def test_duplicate_lines_are_dropped_then_restored_after_owner_is_deleted(
    spark, tmp_path
):
    texts = [(1, "the shared line"), (2, "own\nthe shared line")]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    (tmp_path / "ids.txt").write_text("1\n")
    common_args = ["--lines", str(tmp_path / "lines"), "--save"]
    main(
        [
            "drop-shared-lines",
            "--data",
            str(tmp_path),
            *common_args,
            str(tmp_path / "cleaned"),
        ]
    )
    main(
        [
            "forget-lines",
            "--ids",
            str(tmp_path / "ids.txt"),
            *common_args,
            str(tmp_path / "back"),
        ]
    )
    cleaned_df, owner_changes_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("cleaned", "back")
    )
    assert to_multiset(cleaned_df.select("doc_id", "text", "n_chars")) == to_multiset(
        [(*texts[0], 15), (2, "own", 3)]
    )
    assert to_multiset(owner_changes_df.drop("key")) == to_multiset([(1, 2)])

    main(
        [
            "clean-again",
            "--data",
            str(tmp_path),
            "--since",
            "1",
            *common_args,
            str(tmp_path / "again"),
        ]
    )
    recleaned_df = spark.read.parquet(str(tmp_path / "again")).filter("doc_id = 2")
    assert to_multiset(recleaned_df.select("doc_id", "text", "n_chars")) == to_multiset(
        [(*texts[1], 19)]
    )
