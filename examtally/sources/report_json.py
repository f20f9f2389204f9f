"""Dashboard export of the report: sharded JSON objects keyed by entity, with a manifest per year.

Clients first fetch ``<year>/manifest.json``. An entity's ``shard`` is the CRC-32 of its UTF-8 id
modulo ``shards``, so looking up a few entities reads only a few files regardless of the year's size.
The manifest also records each file's ``sha256``. Serialization is deterministic, so the digest
serves both as an integrity check and for change detection between releases.
"""

import math
import re
import zlib
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    crc32,
    explode,
    from_json,
    inline,
    lit,
    map_from_entries,
    raise_error,
    regexp_extract,
    sha2,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import MapType, StringType, StructField, StructType

from examtally import schemas
from examtally.domain import BUCKET_FIELDS, TOP_FIELDS
from examtally.errors import DamagedReleaseError, DataError
from examtally.folders import create_empty_df
from examtally.operators.entities import addressable_entities
from examtally.operators.years import lookup_by_year, filter_years
from examtally.session import run_concurrently
from examtally.sources.releases import Release, ReleaseStore

# Maps report columns to the field names the dashboard expects.
DASHBOARD_FIELD_NAMES = {
    "name": "nume",
    "level": "nivel",
    "area": "mediu",
    "present": "prez",
    "absent": "abs",
    "mean": "med",
    **{field: field for field in (*TOP_FIELDS, *BUCKET_FIELDS)},
}

# About 7 MB of JSON. For a typical country, a full year fits in one file.
ENTITIES_PER_FILE = 20_000

_ALL_FIELDS = tuple(DASHBOARD_FIELD_NAMES.values())
_SHARD_KEY = ("exam_year", "shard")
_SHARD_PATH_REGEX = r"shard=(\d+)/[^/]*$"
_FILE_TEXT_SCHEMA = (
    "exam_year int, shard int, listed bigint, is_intact boolean, value string"
)
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}

# Fail on a corrupt export instead of silently returning partial data.
_STRICT_JSON_OPTIONS = {"mode": "FAILFAST"}
_COUNT_MISMATCH_MESSAGE = (
    "an exported file does not hold as many entities as its manifest lists"
)
_DIGEST_MISMATCH_MESSAGE = (
    "an exported file does not have the digest that its manifest lists"
)


def get_shard_index(entity_id: str, shard_count: int) -> int:
    """Return the index of the shard that contains an entity."""
    return zlib.crc32(entity_id.encode()) % shard_count


def _get_shard_count(release: Release) -> int:
    """Return the shard count, or 1 for an empty release or corrupt manifest so any id has a shard."""
    return release.about.get("shards") or 1


def _fields() -> list[Column]:
    return [col(column).alias(name) for column, name in DASHBOARD_FIELD_NAMES.items()]


def _build_record_schema(fields: Collection[str]) -> StructType:
    report_schema = StructType.fromDDL(schemas.REPORT)
    selected = (
        (column, name)
        for column, name in DASHBOARD_FIELD_NAMES.items()
        if name in fields
    )
    return StructType(
        [StructField(name, report_schema[column].dataType) for column, name in selected]
    )


def _serialize_shards(entities_df: DataFrame, keyed: bool) -> DataFrame:
    """Return one row per shard with its ``entities`` count and JSON ``value``, sorted by entity id."""
    if keyed:
        entry = struct("entity_id", struct(*_fields()))
        json_text = to_json(map_from_entries("members"), _KEEP_NULLS_OPTIONS)
    else:
        entry = struct("entity_id", *_fields())
        json_text = array_join(
            transform("members", lambda x: to_json(x, _KEEP_NULLS_OPTIONS)), "\n"
        )
    shards_df = entities_df.groupBy(*_SHARD_KEY).agg(
        sort_array(collect_list(entry)).alias("members")
    )
    return shards_df.select(
        *_SHARD_KEY, size("members").alias("entities"), json_text.alias("value")
    )


def _parse_shards(
    files_df: DataFrame, keyed: bool, fields: Collection[str]
) -> DataFrame:
    """Parse shard files into entity rows, failing on a digest or entity count mismatch."""
    if keyed:
        parsed = from_json(
            "value",
            MapType(StringType(), _build_record_schema(fields)),
            _STRICT_JSON_OPTIONS,
        )
    else:
        line_schema = StructType(
            [StructField("entity_id", StringType()), *_build_record_schema(fields)]
        )
        lines = array_remove(split("value", "\n"), "")
        parsed = transform(
            lines, lambda line: from_json(line, line_schema, _STRICT_JSON_OPTIONS)
        )
    is_complete = size("parsed") == col("listed")
    verified = when(col("is_intact"), col("parsed")).otherwise(
        raise_error(_DIGEST_MISMATCH_MESSAGE)
    )
    entities = when(is_complete, verified).otherwise(
        raise_error(_COUNT_MISMATCH_MESSAGE)
    )
    parsed_df = files_df.withColumn("parsed", parsed)
    if not keyed:
        return parsed_df.select("exam_year", inline(entities))
    records_df = parsed_df.select(
        "exam_year", explode(entities).alias("entity_id", "record")
    )
    return records_df.select("exam_year", "entity_id", "record.*")


@dataclass(frozen=True)
class ReportExport:
    """Reads and writes the JSON export. To write, call :meth:`stage`, then ``releases.publish``."""

    releases: ReleaseStore

    def stage(
        self,
        report: DataFrame,
        metadata_by_year: Mapping[int, Mapping[str, Any]],
        keyed: bool = True,
        entities_per_file: int = ENTITIES_PER_FILE,
        row_counts: Mapping[int, int] | None = None,
    ) -> list[Release]:
        """Write shard files for the years in ``metadata_by_year`` and return unpublished drafts.

        Raises :class:`DamagedReleaseError` unless each shard has exactly one file, since a manifest
        built from partial output would look like a valid, smaller report. The report's rows are
        counted first unless ``row_counts`` is provided for those years.
        """
        report = filter_years(report, list(metadata_by_year))
        run_dir = self.releases.begin()
        if row_counts is None:
            row_counts = dict(report.groupBy("exam_year").count().collect())
        shard_counts = {
            year: math.ceil(count / entities_per_file)
            for year, count in row_counts.items()
        }
        sharded_df = report.withColumn(
            "shard", crc32("entity_id") % lookup_by_year(shard_counts)
        )
        partitioned_df = sharded_df.repartition(
            max(sum(shard_counts.values()), 1), *_SHARD_KEY
        )
        files_df = _serialize_shards(
            addressable_entities(partitioned_df, "shard"), keyed
        )
        observation = Observation()
        # Observe stats during the write instead of reading the files back, so bad writes are detected too.
        summary = struct(*_SHARD_KEY, "entities", sha2(concat("value", lit("\n")), 256))
        observed_df = files_df.observe(
            observation, collect_list(summary).alias("files")
        )
        observed_df.drop("entities").write.partitionBy(*_SHARD_KEY).text(run_dir)
        rows = observation.get["files"] if shard_counts else []
        shard_stats = {
            (year, shard): {"entities": n, "sha256": digest}
            for year, shard, n, digest in rows
        }

        def with_shard_stats(year: int, file: Mapping[str, Any]) -> dict[str, Any]:
            shard = int(re.search(_SHARD_PATH_REGEX, file["name"])[1])
            return {**file, "shard": shard, **shard_stats.get((year, shard), {})}

        drafts = []
        for year, metadata in metadata_by_year.items():
            layout = {"keyed": keyed, "shards": shard_counts.get(year, 0)}
            draft = self.releases.draft(run_dir, year, {**metadata, **layout})
            drafts.append(
                replace(
                    draft, files=[with_shard_stats(year, file) for file in draft.files]
                )
            )
        written_shards = [
            (draft.exam_year, file["shard"]) for draft in drafts for file in draft.files
        ]
        if sorted(written_shards) != sorted(shard_stats):
            raise DamagedReleaseError(
                f"{run_dir} has {len(written_shards)} files for {len(shard_stats)} shards"
            )
        return drafts

    def _visible(self, years: Sequence[int]) -> list[Release]:
        release_by_year = {year: self.releases.visible(year) for year in years}
        if missing_years := [
            year for year, release in release_by_year.items() if release is None
        ]:
            raise DataError(f"{self.releases.path} has no export of {missing_years}")
        return list(release_by_year.values())

    def _checked(self, release: Release, shards: Collection[int]) -> Release:
        """Prune the release to ``shards`` and validate it without listing other shard directories."""
        if not release.about:
            return self.releases.checked(release)
        pruned = replace(
            release, files=[file for file in release.files if file["shard"] in shards]
        )
        return self.releases.checked(pruned, [f"shard={shard}" for shard in shards])

    def _texts(self, releases: Iterable[Release], **options) -> DataFrame:
        """Read one row per file, with the manifest's entity count and a digest match flag."""
        spark = self.releases.spark
        shard = regexp_extract("_metadata.file_path", _SHARD_PATH_REGEX, 1)

        def lookup_manifest_field(release: Release, field: str) -> Column:
            pairs = (
                f"{file['shard']}:{file[field]}"
                for file in release.files
                if field in file
            )
            return str_to_map(lit(",".join(pairs)))[shard]

        def scan_release(release: Release) -> DataFrame:
            paths = [
                f"{self.releases.path}/{release.folder}/{file['name']}"
                for file in release.files
            ]
            is_intact = coalesce(
                sha2("value", 256) == lookup_manifest_field(release, "sha256"),
                lit(True),
            )
            expected_count = lookup_manifest_field(release, "entities").cast("bigint")
            columns = (
                lit(release.exam_year),
                shard.cast("int"),
                expected_count,
                is_intact,
                "value",
            )
            return (
                spark.read.options(**options)
                .text(paths, wholetext=True)
                .select(*columns)
            )

        dfs = (scan_release(release) for release in releases if release.files)
        return reduce(DataFrame.union, dfs, create_empty_df(spark, _FILE_TEXT_SCHEMA))

    def _intact_texts(self, releases: Iterable[Release]) -> DataFrame:
        """Like :meth:`_texts`, but skip missing, unreadable and modified files."""
        files_df = self._texts(
            releases, ignoreCorruptFiles=True, ignoreMissingFiles=True
        )
        # Replace the flag with a literal so downstream references do not recompute the digest.
        return files_df.filter("is_intact").withColumn("is_intact", lit(True))

    def _entities(
        self,
        releases: Sequence[Release],
        fields: Collection[str] = _ALL_FIELDS,
        skip_altered: bool = False,
    ) -> DataFrame:
        read_files = self._intact_texts if skip_altered else self._texts
        dfs = (
            _parse_shards(
                read_files(r for r in releases if r.about["keyed"] == keyed),
                keyed,
                fields,
            )
            for keyed in {release.about["keyed"] for release in releases} or {True}
        )
        return reduce(DataFrame.union, dfs)

    def read(
        self,
        years: Sequence[int],
        ids: Sequence[str] | None = None,
        fields: Collection[str] = _ALL_FIELDS,
        skip_altered: bool = False,
    ) -> DataFrame:
        """Read one row per entity, with dashboard field names, optionally filtered to ``ids``.

        Only shards that can contain the ids are listed and opened. Raises if a year was never
        exported or any of those files does not match its manifest. Files are validated in full,
        but only the requested ``fields`` are parsed.

        With ``skip_altered``, modified or unreadable files of the expected size are skipped instead
        of raising. The caller must then reconcile each year against :meth:`entity_counts`.
        """
        if ids is None:
            releases = list(map(self.releases.checked, self._visible(years)))
            return self._entities(releases, fields, skip_altered)
        pruned_releases = [
            self._checked(
                release,
                {
                    get_shard_index(entity_id, _get_shard_count(release))
                    for entity_id in ids
                },
            )
            for release in self._visible(years)
        ]
        return self._entities(pruned_releases, fields, skip_altered).filter(
            col("entity_id").isin(list(ids))
        )

    def entity_counts(self, years: Sequence[int]) -> dict[int, int]:
        """Return each year's entity count from its manifest. Every file has at least one entity."""
        return {
            release.exam_year: sum(file["entities"] for file in release.files)
            for release in self._visible(years)
        }

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read all entities in the shards that the ``exam_year`` and ``entity_id`` keys map to.

        ``keys_df`` can be any size, since only shard indexes are collected to the driver. Null ids
        and years that were never exported are ignored.
        """
        release_by_year = {
            release.exam_year: release
            for release in self._visible(self.releases.years())
        }
        shard_count = lookup_by_year(
            {
                year: _get_shard_count(release)
                for year, release in release_by_year.items()
            }
        )
        keys_by_year = filter_years(keys_df, list(release_by_year)).groupBy("exam_year")
        required_shards = keys_by_year.agg(
            collect_set(crc32("entity_id") % shard_count)
        ).collect()
        return self._entities(
            [
                self._checked(release_by_year[year], {*shards})
                for year, shards in required_shards
            ]
        )

    def read_changed(self, years: Sequence[int]) -> tuple[DataFrame, DataFrame]:
        """Return the previous and current releases' entities from the shards that changed.

        Files identical in both are not opened. A year with only one retained release yields no rows.
        """

        def prune_unchanged(release: Release, other: Release) -> Release:
            other_digests = {file["sha256"] for file in other.files if "sha256" in file}
            changed_files = (
                file
                for file in release.files
                if file.get("sha256") not in other_digests
            )
            return self._checked(release, {file.get("shard") for file in changed_files})

        histories = [
            self.releases.kept(release.exam_year) for release in self._visible(years)
        ]
        pairs = [history[:2] for history in histories if len(history) > 1]
        previous_df = self._entities([prune_unchanged(old, new) for new, old in pairs])
        return previous_df, self._entities(
            [prune_unchanged(new, old) for new, old in pairs]
        )

    def _damage(self, releases: Sequence[Release]) -> dict[int, list[str]]:
        """Find corrupt files in releases of distinct years, reading correctly sized files in one job."""
        corrupt_files = {
            release.exam_year: {*self.releases.damage(release)} for release in releases
        }
        to_verify = [
            replace(
                r,
                files=[
                    file
                    for file in r.files
                    if file["name"] not in corrupt_files[r.exam_year]
                ],
            )
            for r in releases
        ]
        intact_shards = {
            *map(tuple, self._intact_texts(to_verify).select(*_SHARD_KEY).collect())
        }
        for release in to_verify:
            modified = (
                file
                for file in release.files
                if (release.exam_year, file["shard"]) not in intact_shards
            )
            corrupt_files[release.exam_year].update(file["name"] for file in modified)
        return {year: sorted(names) for year, names in corrupt_files.items() if names}

    def damage(self, years: Sequence[int]) -> dict[int, list[str]]:
        """Return the missing, unlisted, unreadable or modified files of each affected year."""
        return self._damage(self._visible(years))

    def roll_back(self, year: int) -> Release:
        """Roll the year back to the latest earlier release whose files all match their digests."""
        return self.releases.roll_back(
            year, lambda release: self._damage([release]).get(year, [])
        )


def write_report_json(
    report: DataFrame,
    path: str,
    years: Sequence[int],
    keyed: bool = True,
    entities_per_file: int = ENTITIES_PER_FILE,
    keep: int | None = None,
) -> None:
    """Overwrite the export for the given years. Each year is replaced atomically across its files.

    Each file is a single JSON object with about ``entities_per_file`` entities. With
    ``keyed=False``, files are JSON Lines instead, one entity per line, for streaming consumers.
    ``keep`` is the retention limit; see :class:`ReleaseStore`.
    """
    export = ReportExport(ReleaseStore(report.sparkSession, path, keep))
    drafts = export.stage(
        report, {year: {} for year in years}, keyed, entities_per_file
    )
    export.releases.publish(drafts)


def scan_report_json(
    spark: SparkSession,
    path: str,
    years: Sequence[int],
    ids: Sequence[str] | None = None,
) -> DataFrame:
    """Read the exported entities for the given years. See :meth:`ReportExport.read`."""
    return ReportExport(ReleaseStore(spark, path)).read(years, ids)


def with_report_column_names(exported_df: DataFrame) -> DataFrame:
    """Rename dashboard fields back to the report's column names."""
    return exported_df.withColumnsRenamed(
        {name: column for column, name in DASHBOARD_FIELD_NAMES.items()}
    )
