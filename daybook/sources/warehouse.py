"""The storage layout of a deployment."""

from pyspark.sql import SparkSession

from daybook.sources.archive import Archive
from daybook.sources.store import Store
from daybook.sources.workspace import generate_unique_path


class Warehouse:
    """The live tables, archive and published reports under a common root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.live = Store(spark, f"{self.root}/live")
        self.archive = Archive.beside(self.live.root)
        self.reports = Store(spark, f"{self.root}/reports")


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse at a unique path in the shared checkpoint directory."""
    return Warehouse(spark, generate_unique_path(spark, "warehouse"))
