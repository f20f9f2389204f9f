"""Fault injection helpers that fail jobs at a chosen point or corrupt their files."""

from contextlib import AbstractContextManager
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, raise_error, when

from examtally.sources.releases import ReleaseStore

FAULT_MESSAGE = "fault injected by the test"


def inject_task_failure(df: DataFrame, condition: Column) -> DataFrame:
    """Return the same rows, but fail any task that evaluates the last column of a matching row."""
    last_column = df.columns[-1]
    failing_expr = when(condition, raise_error(FAULT_MESSAGE)).otherwise(
        col(last_column)
    )
    return df.repartition(4).withColumn(last_column, failing_expr)


def stop(*_arguments, **_options):
    """Raise an error to simulate a process crash at the patched step."""
    raise RuntimeError(FAULT_MESSAGE)


def inject_file_loss() -> AbstractContextManager:
    """Return a patch that deletes a part file from each new release before its manifest is built."""
    original_draft = ReleaseStore.draft

    def delete_file_then_draft(
        store: ReleaseStore, run_dir: str, year: int, metadata: dict
    ):
        next(Path(run_dir).glob(f"exam_year={year}/**/part-*")).unlink()
        return original_draft(store, run_dir, year, metadata)

    return patch.object(ReleaseStore, "draft", delete_file_then_draft)


def overwrite(path: Path, content: bytes) -> None:
    """Overwrite a file with content of the same size.

    Also deletes its .crc file to simulate storage that has no checksums of its own.
    """
    assert len(content) == path.stat().st_size
    path.write_bytes(content)
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


def replace_first_in_file(path: Path, old: str, new: str) -> None:
    """Replace the first occurrence of `old` in a file with `new`."""
    content = path.read_bytes()
    assert old.encode() in content
    overwrite(path, content.replace(old.encode(), new.encode(), 1))
