"""Tables of an output folder as runs behind one pointer.

A run writes its months under a folder of its own::

    <root>/runs/<run>/<layer>/<table>/of_month=YYYY_MM/

and nothing there changes afterwards.  What readers see is the newest file in
``<root>/versions/``: it names, for each month of each table, the runs that hold
it: one that wrote the month, and any that added rows since.  A run becomes visible by adding one such file, all its tables at once; a run
that fails before leaves every reader on the last good version.  Files are
written once and never copied.

Runs that no version needs any more stay on disk until an operator removes them;
``unused_runs`` lists them.  Only ``remove_copies`` deletes anything, and only what
this process has written itself.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.util import inheritable_thread_target

from forecourt.session import make_room
from forecourt.sources.files import CSV_OPTIONS, CSV_READ_OPTIONS, child_names, remove_folder, stored_bytes, write_text

CSV_TIMES_PARQUET = 5  # about how much larger a table is as CSV
MONTHS_AT_ONCE = 8


class Store:
    """The tables under ``root`` as of the newest version, or as a run is about to leave them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.tables: dict[str, dict] = {}
        self.extracts: str | None = None
        self.number = max((int(n.removesuffix(".json")) for n in child_names(spark, f"{self.root}/versions")
                           if n.endswith(".json")), default=0)
        if self.number:
            text = spark.read.text(f"{self.root}/versions/{self.number:08d}.json", wholetext=True).first()[0]
            state = json.loads(text)
            self.tables, self.extracts = state["tables"], state["extracts"]

    def months(self, table: str) -> list[str]:
        """The months that the table has a folder for."""
        return sorted(self.tables[table]["months"])

    def paths(self, table: str, months: list[str] | None = None) -> list[str]:
        held = self.tables[table]["months"]
        return [f"{self.root}/runs/{run}/{table}/of_month={m}" for m in sorted(held) if months is None or m in months
                for run in held[m]]

    def _make_room(self, table: str, paths: list[str]) -> None:
        size = sum(stored_bytes(self.spark, p) for p in paths)
        make_room(self.spark, size // CSV_TIMES_PARQUET if self.tables[table]["format"] == "csv" else size)

    def read(self, table: str, months: list[str] | None = None) -> DataFrame:
        """The rows of a table, of all months or only of some; other months' files aren't listed."""
        schema = T.StructType.fromJson(self.tables[table]["schema"])
        paths = self.paths(table, months)
        if not paths:
            return self.spark.createDataFrame([], schema)
        self._make_room(table, paths)
        if self.tables[table]["format"] == "csv":
            return self.spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(paths)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_months(self, table: str, months: list[str] | None = None) -> DataFrame:
        """``read``, with the month of each row for CSV tables too, which don't hold it."""
        rows = self.read(table, months)
        if "drop_month" in rows.columns:
            return rows
        if not self.paths(table, months):
            return rows.withColumn("drop_month", F.lit(None).cast("string"))
        return rows.select("*", F.regexp_extract("_metadata.file_path", "of_month=([^/]+)/", 1).alias("drop_month"))

    def relation(self, table: str) -> str:
        """SQL for the table's rows, to stand after FROM in a view."""
        paths = [p.removeprefix(f"{self.root}/runs/") for p in self.paths(table)]
        if paths:
            self._make_room(table, self.paths(table))
            inner = paths[0] if len(paths) == 1 else f"{{{','.join(paths)}}}"
            return f"parquet.`{self.root}/runs/{inner}`"
        fields = T.StructType.fromJson(self.tables[table]["schema"])
        columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
        return f"(SELECT {columns} WHERE false)"

    def relations(self, layer: str) -> dict[str, str]:
        return {t.removeprefix(f"{layer}/"): self.relation(t) for t in self.tables if t.startswith(f"{layer}/")}

    def unused_runs(self) -> list[str]:
        """Folders of runs that the newest version doesn't read."""
        used = {run for t in self.tables.values() for runs in t["months"].values() for run in runs}
        return [f"{self.root}/runs/{n}" for n in child_names(self.spark, f"{self.root}/runs")
                if n not in used and self.extracts != f"{self.root}/runs/{n}/extracts"]

    def old_copies(self, tables: list[str]) -> list[str]:
        """Folders of these tables, and of extracts, that runs left and the newest version doesn't read."""
        read = {p for t in tables for p in self.paths(t)}
        runs = [f"{self.root}/runs/{n}" for n in child_names(self.spark, f"{self.root}/runs")]
        months = [f"{run}/{t}/{n}" for run in runs for t in tables for n in child_names(self.spark, f"{run}/{t}")
                  if n.startswith("of_month=")]
        extracts = [f"{run}/extracts" for run in runs if "extracts" in child_names(self.spark, run)]
        return [p for p in [*months, *extracts] if p not in read and p != self.extracts]

    def remove_copies(self, tables: list[str]) -> list[str]:
        """Delete the old copies that this process wrote; returns those of others, for an operator to remove."""
        old = self.old_copies(tables)
        own = [p for p in old if any(p.startswith(f"{folder}/") for folder in Run.made)]
        for path in own:
            remove_folder(self.spark, path)
        return [p for p in old if p not in own]


class Run(Store):
    """A new run over the newest version; ``publish`` makes it the next one.

    Reading through the run shows its own tables already.  ``months`` are the
    months that it replaces in every table it writes, those without rows
    included; None replaces whole tables.
    """

    made: set[str] = set()  # folders of all runs of this process

    def __init__(self, spark: SparkSession, root: str, months: list[str] | None = None):
        super().__init__(spark, root)
        self.replaced, self.written, self.added = months, {}, set()
        self.name = uuid.uuid4().hex[:12]
        self.folder = f"{self.root}/runs/{self.name}"
        Run.made.add(self.folder)

    def write(self, table: str, df: DataFrame, file_format: str = "parquet", add: bool = False) -> None:
        """Write the rows of all replaced months, by ``drop_month``; with ``add``, rows beside those that are there.

        Rows are gathered by month first, large months in several tasks, so that
        a month has few files.  CSV files have no drop_month inside.
        """
        path, month = f"{self.folder}/{table}", F.col("drop_month").alias("of_month")
        columns = [c for c in df.columns if file_format == "parquet" or c != "drop_month"]
        writer = df.hint("rebalance", "drop_month").select(*columns, month).write.partitionBy("of_month")
        writer.options(**CSV_OPTIONS if file_format == "csv" else {}).format(file_format).save(path)
        found = [n.removeprefix("of_month=") for n in child_names(self.spark, path) if n.startswith("of_month=")]
        if file_format == "csv":  # a month without rows still gets a file with the header
            for label in set(self.replaced or []) - set(found):
                df.select(*columns).limit(0).coalesce(1).write.options(**CSV_OPTIONS).csv(f"{path}/of_month={label}")
                found.append(label)
        self.written[table] = {"schema": df.select(*columns).schema.jsonValue(), "format": file_format,
                               "months": {m: [self.name] for m in found}}
        if add:
            self.added.add(table)
        self._show(table)

    def write_csv_copy(self, table: str, source: str, change: Callable[[DataFrame], DataFrame],
                       months: list[str] | None = None) -> None:
        """Write the changed rows of a stored table as CSV, without gathering them by month again.

        Each month is read from its own folder and written to its own, several side
        by side.  ``months`` limits what is read; replaced months without rows get a
        file with the header alone.
        """
        held = [m for m in self.months(source) if months is None or m in months]
        labels = sorted({*held, *(self.replaced or [])})

        def rows(month: str) -> DataFrame:
            return change(self.read(source, [month] if month in held else [])).drop("drop_month")

        def write(month: str) -> None:
            rows(month).write.options(**CSV_OPTIONS).csv(f"{self.folder}/{table}/of_month={month}")

        with ThreadPool(MONTHS_AT_ONCE) as pool:
            pool.map(inheritable_thread_target(self.spark)(write), labels)
        self.written[table] = {"schema": rows("").schema.jsonValue(), "format": "csv",
                               "months": {m: [self.name] for m in labels}}
        self._show(table)

    def _show(self, table: str) -> None:
        old = self.tables.get(table, {"months": {}})["months"]
        new = self.written[table]
        if table in self.added:
            months = {m: [*old.get(m, []), *new["months"].get(m, [])] for m in {**old, **new["months"]}}
        else:
            kept = {m: runs for m, runs in old.items() if self.replaced is not None and m not in self.replaced}
            months = {**kept, **new["months"]}
        self.tables[table] = {**new, "months": months}

    def extracts_folder(self) -> str:
        """Where this run puts its extracts."""
        self.written["extracts"] = f"{self.folder}/extracts"
        self.extracts = self.written["extracts"]
        return self.extracts

    def publish(self) -> Store:
        """Make everything that this run has written visible in one step.

        What other runs published meanwhile stays, but for the same months of
        the same tables.
        """
        now = Store(self.spark, self.root)
        self.tables, self.extracts = now.tables, self.written.pop("extracts", now.extracts)
        for table in self.written:
            self._show(table)
        write_text(self.spark, f"{self.root}/versions/{now.number + 1:08d}.json",
                   json.dumps({"tables": self.tables, "extracts": self.extracts}))
        return Store(self.spark, self.root)
