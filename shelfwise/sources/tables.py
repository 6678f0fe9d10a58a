"""Parquet tables with atomic writes.

Spark's ``overwrite`` deletes before it writes, and its ``append`` can fail midway. Each write
therefore goes to a new numbered subdirectory, and is committed only once Spark adds the
``_SUCCESS`` marker. Nothing is ever deleted; ``obsolete_folders`` lists what a retention job can
remove. Concurrent writers are not supported.

When a table has too many directories, the newest ones are compacted into one, whose name records
the first commit it supersedes. Compaction is size-tiered: a directory is included only once the
later ones total half its size, so write cost scales with the size of the change, not the table.
"""

import re
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.session import create_local_frame
from shelfwise.sources import filesystem

# Maximum number of directories per read; exceeding it triggers compaction.
MAX_FOLDERS = 16
# Never broadcast the join keys when more than this many rows have changed.
MAX_BROADCAST_ROWS = 500_000
# Tasks read whole row groups, and a default-sized Parquet row group can hold many millions of rows.
MAX_GROUP_ROWS = 125_000

_COMMIT_DIR_PATTERN = re.compile(
    r"(\d{8})(?:-from-(\d{8}))?-(replace|append|upsert)(?:-(.+))?"
)


class _Commit(NamedTuple):
    number: int
    first_covered: int
    kind: str
    tag: str | None
    folder: str


class StoredTable:
    """A fixed-schema table at ``path``; ``key`` lists the columns that ``upsert`` matches on."""

    def __init__(
        self, spark: SparkSession, path: str, ddl: str, key: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.ddl = ddl
        self.key = list(key)
        self.schema = StructType.fromDDL(ddl)

    def exists(self) -> bool:
        """Return whether the table has at least one completed commit."""
        return any(map(self._finished, reversed(self._writes())))

    def create(self, rows: DataFrame | None = None) -> None:
        """Create the table if it doesn't exist, either empty or populated with ``rows``."""
        if not self.exists():
            self.replace(self._scan([]) if rows is None else rows)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from its current contents."""
        self._write("replace", rows)

    def rebuild(self, tag: str, build: Callable[[], DataFrame]) -> None:
        """Overwrite the table with ``build()``, unless its contents were built with this ``tag``.

        Use a tag that identifies the inputs so that a restarted job skips completed stages.
        """
        if not self.is_built(tag):
            self._write("replace", build(), tag)

    def is_built(self, tag: str) -> bool:
        """Return whether the table contains exactly what ``rebuild`` wrote with ``tag``."""
        return [commit.tag for commit in self._current()] == [tag]

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        """Append ``rows`` atomically. Appends with the same ``tag`` are idempotent.

        Once obsolete directories are removed, only the last tag of each compaction is retained.
        """
        if tag is None or not any(
            c.tag == tag and self._finished(c) for c in self._writes()
        ):
            self._write("append", rows, tag)
            self._fold()

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows``, replacing all stored rows with matching keys. Writes only the delta."""
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        self._write("upsert", rows)
        self._fold()

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._outcome(self._current())

    def folders(self) -> list[str]:
        """Return the directories in the current snapshot, oldest first."""
        return [commit.folder for commit in self._current()]

    def obsolete_folders(self) -> list[str]:
        """Return directories of superseded or aborted commits, which ``read`` won't use again."""
        active = self._current()
        latest_number = active[-1].number if active else 0
        return [
            c.folder
            for c in self._writes()
            if c.number < latest_number and c not in active
        ]

    def _fold(self) -> None:
        """Compact the newest commits into one if the table exceeds ``MAX_FOLDERS``."""
        commits = self._current()
        if len(commits) <= MAX_FOLDERS:
            return
        sizes = [
            filesystem.total_bytes(self.spark, commit.folder) for commit in commits
        ]
        eligible_indices = (
            i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])
        )
        to_compact = commits[
            min(next(eligible_indices, MAX_FOLDERS), MAX_FOLDERS - 1) :
        ]
        kinds = {commit.kind for commit in to_compact}
        rows = self._outcome(to_compact)
        if to_compact == commits:
            kind = "replace"
        elif len(kinds) == 1:
            (kind,) = kinds
        else:
            kind = "upsert"
            rows = self.read().join(rows.select(self.key), self.key, "left_semi")
        tag = next((commit.tag for commit in reversed(to_compact) if commit.tag), None)
        self._write(
            f"from-{to_compact[0].first_covered:08d}-{kind}",
            rows.hint("rebalance"),
            tag,
        )

    def _outcome(self, commits: list[_Commit]) -> DataFrame:
        """Return the rows that result from applying consecutive ``commits`` in order."""
        upsert_indices = [
            i for i, commit in enumerate(commits) if i > 0 and commit.kind == "upsert"
        ]
        if not upsert_indices:
            return self._scan(commits)
        return self._merge(
            self._scan(commits[: upsert_indices[0]]), commits[upsert_indices[0] :]
        )

    def _merge(self, base: DataFrame, delta_commits: list[_Commit]) -> DataFrame:
        """Merge ``delta_commits`` into ``base``, dropping rows superseded by a later upsert.

        Changed rows are counted from the Parquet footers. Spark's own estimate uses file size, so
        it would broadcast millions of keys if they compress well.
        """
        changes = self._scan(delta_commits)
        can_broadcast = changes.count() <= MAX_BROADCAST_ROWS

        def apply_join_hint(keys: DataFrame) -> DataFrame:
            return keys if can_broadcast else keys.hint("merge")

        upsert_keys = changes.select(self.key).distinct()
        if len(delta_commits) > 1:
            versioned = reduce(DataFrame.union, map(self._scan_numbered, delta_commits))
            latest_commit = F.max("_write").alias("_last")
            upsert_keys = (
                versioned.filter("_upsert").groupBy(self.key).agg(latest_commit)
            )
            joined = versioned.join(apply_join_hint(upsert_keys), self.key, "left")
            changes = joined.filter("_write >= nvl(_last, 0)")
        unchanged = base.join(
            apply_join_hint(upsert_keys.select(self.key)), self.key, "left_anti"
        )
        return unchanged.select(self.schema.names).union(
            changes.select(self.schema.names)
        )

    def _scan_numbered(self, commit: _Commit) -> DataFrame:
        metadata_cols = {
            "_write": F.lit(commit.number),
            "_upsert": F.lit(commit.kind == "upsert"),
        }
        return self._scan([commit]).withColumns(metadata_cols)

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            return create_local_frame(self.spark, [], self.ddl)
        return self.spark.read.schema(self.schema).parquet(
            *(commit.folder for commit in commits)
        )

    def _write(self, kind: str, rows: DataFrame, tag: str | None = None) -> None:
        if tag is not None and not re.fullmatch(r"[\w.-]+", tag):
            raise ValueError(
                f"a tag becomes part of a folder name, which {tag!r} cannot be"
            )
        commit_number = max((commit.number for commit in self._writes()), default=0) + 1
        dir_name = f"{commit_number:08d}-{kind}" + (f"-{tag}" if tag else "")
        typed_rows = rows.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            )
        )
        writer = typed_rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer = writer.option("parquet.block.row.count.limit", MAX_GROUP_ROWS)
        writer.parquet(f"{self.path}/{dir_name}")

    def _writes(self) -> list[_Commit]:
        """List all commits, including incomplete ones, oldest first."""
        matches = map(
            _COMMIT_DIR_PATTERN.fullmatch, filesystem.entries(self.spark, self.path)
        )
        return [
            _Commit(int(m[1]), int(m[2] or m[1]), m[3], m[4], f"{self.path}/{m[0]}")
            for m in filter(None, matches)
        ]

    def _finished(self, commit: _Commit) -> bool:
        return filesystem.exists(self.spark, f"{commit.folder}/_SUCCESS")

    def _current(self) -> list[_Commit]:
        """List completed commits not superseded by an overwrite or compaction, oldest first."""
        active = []
        for commit in reversed(self._writes()):
            if (
                active and commit.number >= active[-1].first_covered
            ) or not self._finished(commit):
                continue
            active.append(commit)
            if commit.kind == "replace":
                break
        return active[::-1]
