"""Tables partitioned by month, where an update rewrites only the affected partitions."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast import files
from holdfast.execution import create_small_dataframe
from holdfast.sources.versions import Versions

_MANIFEST_SCHEMA = "month_start date, version string"


@dataclass(frozen=True)
class MonthlyTables:
    """Tables where each version stores its changed months and a month-to-version manifest."""

    versions: Versions

    def months(self) -> dict[date, str]:
        """Return the month-to-version mapping from the latest manifest."""
        if not (latest_folder := self.versions.folder()):
            return {}
        manifest_df = self.versions.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{latest_folder}/contents"
        )
        return dict(manifest_df.collect())

    def read(
        self, name: str, schema: StructType | str, months: Iterable[date] | None = None
    ) -> DataFrame:
        """Read the current snapshot of a table, optionally limited to ``months``."""
        spark = self.versions.spark
        manifest = self.months()
        selected_months = manifest if months is None else manifest.keys() & months
        paths = (
            f"{self.versions.root}/{manifest[month]}/{name}/month={month}"
            for month in selected_months
        )
        return spark.read.schema(schema).parquet(
            *(p for p in paths if files.exists(spark, p))
        )

    @contextmanager
    def replace(self, months: Iterable[date]) -> Iterator[str]:
        """Yield a folder for :func:`write_monthly_table` and replace ``months`` on success."""
        with self.versions.publish() as folder:
            manifest = self.months() | dict.fromkeys(months, folder.rpartition("/")[2])
            yield folder
            manifest_df = create_small_dataframe(
                self.versions.spark, manifest.items(), _MANIFEST_SCHEMA
            )
            manifest_df.coalesce(1).write.parquet(f"{folder}/contents")


def write_monthly_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table to a version folder, one partition per ``month_start``, and read it back."""
    path = f"{folder}/{name}"
    df.withColumn("month", F.col("month_start")).write.partitionBy("month").parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
