"""A versioned Parquet table with numbered revisions, for jobs that need idempotent writes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerloom.operators.joins import broadcast_if_small
from offerloom.sources import storage
from offerloom.sources.schemas import LONG, schema_of

REVISIONS_PER_SNAPSHOT = 8


class VersionedTable:
    """A table that stores each revision as a Parquet folder, committed by writing a marker file.

    With a ``key``, a revision's rows replace all earlier rows with the same key, so an upsert
    writes only changed rows. Without one, the table is append-only. Uncommitted revisions are
    never read, and each revision number is applied at most once.

    By default, every eight revisions are compacted into a snapshot, every eight such snapshots
    into a larger one, and so on. After n revisions, a read opens O(log n) folders and each row has
    been rewritten O(log n) times. Snapshots are sorted by ``cluster_by`` to enable data skipping
    on those columns. Cleanup of superseded folders is left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        revisions_per_snapshot: int = REVISIONS_PER_SNAPSHOT,
        cluster_by: Sequence[Column | str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.revisions_per_snapshot = revisions_per_snapshot
        self.cluster_by = list(cluster_by)

    def revisions(self) -> list[int]:
        """Return the committed revision numbers in ascending order."""
        return self._finished("revision")

    def write(self, df: DataFrame, revision: int) -> bool:
        """Commit ``df`` as a revision. Returns False without writing if it already exists."""
        committed = self.revisions()
        if revision in committed:
            return False
        if committed and revision < committed[-1]:
            raise ValueError(
                f"{self.path} is at revision {committed[-1]}; {revision} is too late"
            )
        self._store(df, "revision", revision)
        committed.append(revision)
        if (span := self._span(len(committed))) > 1:
            merged_df = self._merged(*self._layout(committed, len(committed) - span))
            snapshot_df = (
                merged_df.repartitionByRange(*self.cluster_by)
                if self.cluster_by
                else merged_df
            )
            self._store(snapshot_df, "snapshot", revision)
        return True

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._merged(*self._layout(self.revisions()))

    def read_seldom_replaced(self) -> DataFrame:
        """Like :meth:`read`, but optimized for tables where most keys are never updated.

        Eagerly scans the key hashes to find updated keys, then ranks only the rows for those keys.
        """
        df = self._scan_both(*self._layout(self.revisions()))
        df = df.withColumn("_hash", F.xxhash64(*self.key))
        hashes_df = df.groupBy("_hash").agg(
            F.expr("min(number) < max(number) AS again")
        )
        updated_hashes_df = broadcast_if_small(
            storage.materialize(hashes_df.filter("again").drop("again"))
        )
        latest_df = self._latest(df.join(updated_hashes_df, "_hash", "left_semi"))
        return latest_df.unionByName(
            df.join(updated_hashes_df, "_hash", "left_anti")
        ).drop("_hash", "number")

    def read_revision(self, revision: int) -> DataFrame:
        """Read the rows written in a single revision."""
        return self._scan("revision", [revision]).drop("number")

    def read_unmerged(self) -> DataFrame:
        """Scan without deduplicating. May return superseded rows, so use for immutable columns."""
        return self._scan_both(*self._layout(self.revisions())).drop("number")

    def _span(self, n_revisions: int) -> int:
        """Return the number of revisions covered by a snapshot taken after ``n_revisions``."""
        span = 1
        while n_revisions % (span * self.revisions_per_snapshot) == 0:
            span *= self.revisions_per_snapshot
        return span

    def _layout(
        self, committed: list[int], skip: int = 0
    ) -> tuple[list[int], list[int]]:
        """Return the fewest snapshots and revisions that cover ``committed[skip:]``."""
        available_snapshots = set(self._finished("snapshot"))
        snapshots = []
        revisions = []
        n_remaining = len(committed)
        while n_remaining > skip:
            has_snapshot = committed[n_remaining - 1] in available_snapshots
            (snapshots if has_snapshot else revisions).insert(
                0, committed[n_remaining - 1]
            )
            n_remaining -= self._span(n_remaining) if has_snapshot else 1
        return snapshots, revisions

    def _merged(self, snapshots: list[int], revisions: list[int]) -> DataFrame:
        df = self._scan_both(snapshots, revisions)
        versions = sorted(snapshots + revisions)
        if self.key and len(versions) > 1:
            # The oldest folder usually holds most of the table, so anti-join it instead of ranking.
            is_oldest = F.col("number") == versions[0]
            updates_df = df.filter(~is_oldest)
            unchanged_df = df.filter(is_oldest).join(
                updates_df.select(self.key), self.key, "left_anti"
            )
            df = self._latest(updates_df).unionByName(unchanged_df)
        return df.drop("number")

    def _latest(self, df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(self.key).orderBy(F.desc("number"))
        )
        return df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")

    def _scan_both(self, snapshots: list[int], revisions: list[int]) -> DataFrame:
        df = self._scan("revision", revisions)
        return df.unionByName(self._scan("snapshot", snapshots)) if snapshots else df

    def _finished(self, kind: str) -> list[int]:
        return sorted(
            map(int, storage.list_dir(self.spark, f"{self.path}/finished/{kind}s"))
        )

    def _store(self, df: DataFrame, kind: str, version: int) -> None:
        version_path = f"{self.path}/{kind}s/number={version}"
        if self.cluster_by:
            df = df.sortWithinPartitions(*self.cluster_by)
        storage.conform_to_schema(df, self.schema).write.parquet(
            version_path, mode="overwrite"
        )
        storage.write_text_file(
            self.spark, f"{self.path}/finished/{kind}s/{version}", ""
        )

    def _scan(self, kind: str, versions: list[int]) -> DataFrame:
        schema = StructType([*self.schema, *schema_of(number=LONG)])
        if not versions:
            return storage.create_local_df(self.spark, [], schema)
        base_path = f"{self.path}/{kind}s"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(
            *[f"{base_path}/number={version}" for version in versions]
        )
