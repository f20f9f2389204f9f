"""Raw input tables: source files decoded into Parquet but not yet cleaned."""

from pyspark.sql import DataFrame, SparkSession

from examtally import schemas


class RawTables:
    """Reader for a directory with one ``<table>.parquet`` file or directory per raw table."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.data_dir}/{table}.parquet"
        )

    @property
    def records(self) -> DataFrame:
        """All records from the county result lists."""
        return self._read("candidate_results", schemas.CANDIDATE_RESULTS)

    @property
    def entries(self) -> DataFrame:
        """All entries from the yearly school registries."""
        return self._read("school_registry", schemas.SCHOOL_REGISTRY)

    @property
    def remaps(self) -> DataFrame:
        """Manually maintained replacements for stale registry codes."""
        return self._read("code_remaps", schemas.CODE_REMAPS)

    @property
    def extra_schools(self) -> DataFrame:
        """Manually maintained list of schools missing from a year's registry."""
        return self._read("extra_schools", schemas.EXTRA_SCHOOLS)

    @property
    def counties(self) -> DataFrame:
        """County codes and names."""
        return self._read("counties", schemas.COUNTIES)

    @property
    def updates(self) -> DataFrame:
        """Archived feed of result updates published after the result list snapshots."""
        return self._read("result_updates", schemas.RESULT_UPDATES)

    @property
    def candidate_files(self) -> DataFrame:
        """Downloaded result files, unparsed."""
        return self._read("candidate_files", schemas.CANDIDATE_FILES)

    @property
    def registry_files(self) -> DataFrame:
        """Registry exports, unparsed."""
        return self._read("registry_files", schemas.REGISTRY_FILES)

    @property
    def selections(self) -> DataFrame:
        """Entity lists saved by dashboard users."""
        return self._read("chart_selections", schemas.CHART_SELECTIONS)
