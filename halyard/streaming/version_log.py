"""Tables kept as a base and a log of later changes, for streams that change a little at a time.

A micro-batch writes only what it changes, as ``changes/version=<n>``.  Readers
merge the changes made since the last ``base/version=<n>``, a whole table.  Once
they add up, the job that writes them merges them into a new base.

A version counts when Spark has marked its folder complete, so readers never see
half of one, and a replayed batch writes its own version again.  Versions that a
newer base replaces stay readable until the base after that; then the run that
wrote them removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

SHARE = 0.1  # size of the changes, as a share of the base, at which they are merged
LONGEST = 50  # versions of changes at which they are merged, however small


class VersionLog:
    """A table below ``path``; ``merge`` makes the current table of a base and the changes since (with ``version``)."""

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame, DataFrame], DataFrame]):
        self.spark, self.path, self.merge = spark, path.rstrip("/"), merge
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._written: set[tuple[str, int]] = set()

    def _place(self, kind: str, version: int | None = None):
        place = self._hadoop.Path(f"{self.path}/{kind}" + ("" if version is None else f"/version={version}"))
        return place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), place

    def _complete(self, kind: str, version: int) -> bool:
        files, place = self._place(kind, version)
        return files.exists(self._hadoop.Path(place, "_SUCCESS"))

    def _versions(self, kind: str, after: int = -1, up_to: int | None = None) -> list[int]:
        files, place = self._place(kind)
        names = [entry.getPath().getName() for entry in files.listStatus(place)] if files.exists(place) else []
        found = (int(name.split("=")[1]) for name in names if name.startswith("version="))
        return sorted(v for v in found if v > after and (up_to is None or v <= up_to))

    def base(self, up_to: int | None = None) -> int | None:
        """The newest whole table (as of ``up_to``), None before there is any."""
        return next((v for v in reversed(self._versions("base", up_to=up_to)) if self._complete("base", v)), None)

    def changes(self, base: int, up_to: int | None = None) -> list[int]:
        return [v for v in self._versions("changes", base, up_to) if self._complete("changes", v)]

    def read(self, up_to: int | None = None) -> DataFrame:
        """The table as of version ``up_to``, or now."""
        base = self.base(up_to)
        if base is None:
            raise FileNotFoundError(f"no complete version under {self.path}")
        return self._merged(base, self.changes(base, up_to))

    def _merged(self, base: int, changes: list[int]) -> DataFrame:
        table = self.spark.read.parquet(f"{self.path}/base/version={base}")
        later = [f"{self.path}/changes/version={v}" for v in changes]
        return self.merge(table, self.spark.read.option("basePath", f"{self.path}/changes").parquet(*later)) if later else table

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{kind}/version={version}")
        self._written.add((kind, version))

    def write_base(self, df: DataFrame, version: int) -> None:
        """Write the whole table as of ``version`` and remove what this run wrote before the base that it follows."""
        previous = self.base(version - 1)
        self._write(df, "base", version)
        replaced = {(kind, v) for kind, v in self._written if previous is not None and (v < previous or (kind, v) == ("changes", previous))}
        for kind, v in replaced:
            files, place = self._place(kind, v)
            files.delete(place, True)
        self._written -= replaced

    def append(self, changes: DataFrame, version: int) -> None:
        """Write the changes of ``version``; merge the log into a new base if it has grown long."""
        self._write(changes, "changes", version)
        base = self.base(version - 1)
        if base is None:
            raise FileNotFoundError(f"no base under {self.path} to change")
        waiting = self.changes(base, version)

        def size(kind: str, v: int) -> int:
            files, place = self._place(kind, v)
            return files.getContentSummary(place).getLength()

        if len(waiting) >= LONGEST or sum(size("changes", v) for v in waiting) >= SHARE * size("base", base):
            self.write_base(self._merged(base, waiting), version)  # never from a base of this version, which a replay overwrites
