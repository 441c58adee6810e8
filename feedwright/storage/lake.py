"""Data lake folder layout shared by all jobs."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from feedwright.storage.files import qualify_location, safe_join
from feedwright.storage.scratch import new_scratch_folder
from feedwright.storage.tables import Table


@dataclass(frozen=True)
class Lake:
    """A data lake whose root folder holds raw copies, staged batches, quarantine, tables and exported files."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        object.__setattr__(self, "root", qualify_location(self.spark, self.root))

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's scratch folder, for runs that must not modify a real lake."""
        return cls(spark, new_scratch_folder(spark, "lake"))

    @property
    def raw(self) -> str:
        return safe_join(self.root, "raw")

    @property
    def stage(self) -> str:
        return safe_join(self.root, "stage")

    @property
    def quarantine(self) -> str:
        return safe_join(self.root, "quarantine")

    @property
    def exports(self) -> str:
        return safe_join(self.root, "exports")

    def table(self, *name_parts: str) -> Table:
        """Return the table for a name such as ``("sales", "order_lines")``. Names are case-insensitive, as in SQL."""
        return Table(
            self.spark,
            safe_join(
                self.root, "/".join(("tables", *filter(None, name_parts))).lower()
            ),
        )
