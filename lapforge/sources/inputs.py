"""Read the input tables in a data directory with their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lapforge import schemas

INPUT_SCHEMAS = {
    "raw_laps": schemas.RAW_LAPS,
    "raw_laps_next": schemas.RAW_LAPS,
    "feed_laps": schemas.FEED_LAPS,
    "round_files": schemas.ROUND_FILES,
    "round_exports": schemas.ROUND_EXPORTS,
    "race_calendar": schemas.RACE_CALENDAR,
    "race_weather": schemas.RACE_WEATHER,
}

# By default a file stream ignores files more than a week older than the newest one, such as a restored batch.
_UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Inputs:
    """Reader for a directory that stores each input as ``<name>.parquet``, either one file or a directory of files."""

    spark: SparkSession
    folder: str

    def raw_laps(self) -> DataFrame:
        """Read all laps loaded so far as string columns, one row per lap and load."""
        return self.read("raw_laps")

    def raw_laps_next(self) -> DataFrame:
        """Read the next batch of raw rows: new races, late-arriving laps and corrections."""
        return self.read("raw_laps_next")

    def all_raw_laps(self) -> DataFrame:
        """Read the laps loaded so far together with the next batch."""
        return self.read("raw_laps", "raw_laps_next")

    def feed_laps(self) -> DataFrame:
        """Read the current timing feed as typed columns, one row per session, driver and lap."""
        return self.read("feed_laps")

    def round_files(self) -> DataFrame:
        """Read the races delivered as CSV text, one row per file."""
        return self.read("round_files")

    def round_exports(self) -> DataFrame:
        """Read the races delivered as Parquet exports, one row per file."""
        return self.read("round_exports")

    def race_weather(self) -> DataFrame:
        """Read the rain and track temperature data, one row per race and lap."""
        return self.read("race_weather")

    def race_calendar(self) -> DataFrame:
        """Read the schedule, one row per race."""
        return self.read("race_calendar")

    def read(self, *names: str) -> DataFrame:
        """Read one or more inputs that share a schema."""
        paths = [f"{self.folder}/{name}.parquet" for name in names]
        return self.spark.read.schema(schemas.to_ddl(INPUT_SCHEMAS[names[0]])).parquet(
            *paths
        )

    def stream(self, *names: str, files_per_batch: int | None = None) -> DataFrame:
        """Read one or more inputs that share a schema as a single file stream."""
        reader = self.spark.readStream.schema(
            schemas.to_ddl(INPUT_SCHEMAS[names[0]])
        ).option("maxFileAge", _UNLIMITED_FILE_AGE)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        name_glob = "{" + ",".join(names) + "}"
        return reader.parquet(f"{self.folder}/{name_glob}.parquet")
