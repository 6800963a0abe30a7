"""Versions of a group of stored tables that change together.

A run writes what it changes and then one marker row. Readers follow markers only,
so they see all of a run's tables or none, and a run that stopped half-way leaves
nothing but files that nobody reads. No file is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

#: Columns of a run's marker row.
MARKER = "run string, attempt string, whole array<string>, kept array<string>"


class TableStates:
    """Tables under one folder, starting from ``start`` and changed by one run after the other.

    Tables named in ``growing`` only get rows added, unless a run replaces them: a
    run stores just its new ones. All other tables are stored whole. Runs are named
    by labels that sort in time order.
    """

    def __init__(self, spark: SparkSession, folder: str, start: Mapping[str, DataFrame], growing: tuple[str, ...] = ()):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.start, self.growing = dict(start), growing
        self.runs = self._complete_runs()

    def _complete_runs(self) -> dict[str, tuple[str, list[str], list[str]]]:
        """Folder of every complete run by its label, in order, with the tables that it stored whole and those it left alone."""
        try:
            markers = self.spark.read.schema(MARKER).parquet(f"{self.folder}/_complete").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {label: tuple(rest) for label, *rest in sorted(markers, key=lambda marker: marker.run)}

    def table(self, name: str) -> DataFrame:
        """The table after the newest complete run."""
        start, paths, from_start = self.start[name], [], True
        for attempt, whole, kept in self.runs.values():
            if name in whole:
                paths, from_start = [], False
            if name not in kept:
                paths.append(f"{self.folder}/{attempt}/{name}")
        if not paths:
            return start
        stored = self.spark.read.schema(start.schema).parquet(*paths)
        return start.unionByName(stored) if from_start else stored

    def open_run(self, label: str) -> Run:
        return Run(self, label)


class Run:
    """The tables that one run writes; ``complete`` makes them visible at once."""

    def __init__(self, states: TableStates, label: str):
        self.states, self.label, self.attempt = states, label, f"{label}-{uuid.uuid4().hex}"
        self.written: set[str] = set()
        self.whole: set[str] = set()
        self.kept: set[str] = set()

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Stores a table, or the new rows of a growing one, and reads it back. Other names are kept beside them."""
        path = f"{self.states.folder}/{self.attempt}/{name}"
        if name in self.states.start:
            rows = rows.select(*self.states.start[name].columns)
        rows.write.mode("errorifexists").parquet(path)
        self.written.add(name)
        if name not in self.states.growing:
            self.whole.add(name)
        return self.states.spark.read.schema(rows.schema).parquet(path)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Stores a growing table whole, in place of all the rows it had."""
        self.whole.add(name)
        return self.write(name, rows)

    def keep(self, *names: str) -> None:
        """Leaves tables as the run before left them, without a copy."""
        self.kept.update(names)

    def complete(self) -> None:
        if missing := set(self.states.start) - self.written - self.kept:
            raise ValueError(f"run {self.label} has not written {sorted(missing)}")
        done = (self.attempt, sorted(self.whole), sorted(self.kept))
        marker = self.states.spark.createDataFrame([(self.label, *done)], MARKER)
        marker.coalesce(1).write.mode("append").parquet(f"{self.states.folder}/_complete")
        self.states.runs[self.label] = done
