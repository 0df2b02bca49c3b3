"""Storage layout for pipeline stage outputs under a single root."""

from pyspark.sql import SparkSession

from trackflow.plans.gold.build import GoldModels
from trackflow.plans.silver.extras import SpeciesTables
from trackflow.plans.silver.retry import CleaningLog
from trackflow.plans.silver.table import clean_table
from trackflow.sources.landing import LandingZone
from trackflow.sources.run_log import RunLog
from trackflow.sources.tables import VersionedTable


class Storage:
    """Tables shared between pipeline stages.

    The clean table and gold models are stored in ``file_format``. If ``database`` is set, they are
    registered in that Spark catalog database as ``clean_fixes``, ``movements`` and ``weekly_report``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        database: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.database = database
        self.landing_root = f"{root}/bronze"
        self.gold_root = f"{root}/gold"
        self.dashboard_root = f"{root}/dashboard"

        self.landing = LandingZone(spark, self.landing_root)
        view_name = database and f"{database}.clean_fixes"
        self.clean = clean_table(spark, f"{root}/silver", file_format, view_name)
        self.cleaning_log = CleaningLog(spark, f"{root}/cleaning_log")
        self.species_tables = SpeciesTables(
            spark, f"{root}/silver_by_species", file_format
        )
        self.gold = GoldModels(spark, self.gold_root, file_format, database)
        self.log = RunLog(spark, f"{root}/run_log")

    def live_root(self, job_name: str) -> str:
        """Return the directory for a streaming job's tables and checkpoint."""
        return f"{self.root}/live/{job_name}"

    def query_result(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/queries/{name}")
