"""The API for a dataset's custom quality and transform hooks."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwright.operators.joins import Lookup
from feedwright.storage.scratch import checkpoint


@dataclass(frozen=True)
class FileRows:
    """A per-file view of the rows passed to a hook.

    The underlying DataFrame holds all files in the run. Every operation is scoped by file, so a hook is
    written for a single file and cannot access another file's rows, yet no file has to fit into one task.
    Every operation also preserves ``row_no``, which upserts use to find the last row for each key.
    """

    frame: DataFrame
    file_columns: Sequence[str]

    def select(self, *columns: str | Column) -> "FileRows":
        selected_cols = self.frame.select(*columns).columns
        metadata_cols = (
            name for name in (*self.file_columns, "row_no") if name not in selected_cols
        )
        return replace(self, frame=self.frame.select(*metadata_cols, *columns))

    def where(self, condition: Column) -> "FileRows":
        return replace(self, frame=self.frame.where(condition))

    def drop(self, *names: str) -> "FileRows":
        return replace(self, frame=self.frame.drop(*names))

    def with_columns(self, **columns: Column) -> "FileRows":
        return replace(self, frame=self.frame.withColumns(columns))

    def aggregate(self, by: Sequence[str] = (), **measures: Column) -> "FileRows":
        """Aggregate to one row per ``by`` group in the file, keeping the ``row_no`` of the group's last row."""
        return replace(
            self, frame=self._grouped(by, {"row_no": F.max("row_no"), **measures})
        )

    def with_totals(self, by: Sequence[str] = (), **measures: Column) -> "FileRows":
        """Add aggregate columns to every row, computed over the whole file or over the row's ``by`` group in it."""
        checkpointed = replace(self, frame=checkpoint(self.frame))
        totals = Lookup(checkpointed._grouped(by, measures))
        return replace(
            self,
            frame=totals.attach(
                checkpointed.frame, [*self.file_columns, *by], null_safe=True
            ),
        )

    def map_pandas(
        self, function: Callable[[pd.DataFrame], pd.DataFrame], schema: str
    ) -> "FileRows":
        """Apply a row-wise pandas function to each batch. It may drop or repeat rows, but must preserve their index.

        Compute any file-level aggregates beforehand using ``with_totals``.
        """
        metadata_cols = [*self.file_columns, "row_no"]

        def map_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                yield function(pdf.drop(columns=metadata_cols)).join(pdf[metadata_cols])

        output_schema = StructType(
            [*self.frame.select(metadata_cols).schema, *StructType.fromDDL(schema)]
        )
        return replace(self, frame=self.frame.mapInPandas(map_batches, output_schema))

    def _grouped(self, by: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
        agg_exprs = (measure.alias(name) for name, measure in measures.items())
        return self.frame.groupBy(*self.file_columns, *by).agg(*agg_exprs)


class Split(NamedTuple):
    """The result of a quality hook. ``failed`` may include its own ``failed_checks`` array."""

    passed: FileRows
    failed: FileRows
