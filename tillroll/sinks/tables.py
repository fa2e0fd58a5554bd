"""Parquet tables with incremental appends and upserts whose cost scales with the changed data."""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructType

from tillroll.functions.text import quoted
from tillroll.plans.joins import split_by_candidate_keys
from tillroll.plans.parallelism import get_shuffle_partitions
from tillroll.plans.staging import PARQUET_CODEC, checkpoint
from tillroll.sinks.catalog import replace_view
from tillroll.sinks.filesystem import Location
from tillroll.sinks.versions import (
    COMPACTED,
    FULL,
    Version,
    committed_versions,
    latest_version,
    new_version,
    was_written_by,
)

_APPEND, _UPSERT = "append", "upsert"
_LAYOUT_FILE = "_layout.json"
_BUCKET = "_key_bucket"
# Bucket integer keys in contiguous ranges, since new and updated keys tend to be close together.
_RUN_BITS = 16

# After this many increments, compact them into their buckets if their size justifies the rewrite.
# Otherwise, merge them into a single increment.
_COMPACT_AFTER_INCREMENTS = 16
_COMPACTION_SIZE_RATIO = 0.25
# Appends this large scan as efficiently as base files, so they skip compaction.
_LARGE_APPEND_BYTES = 256 * 2**20


@dataclass(frozen=True)
class _Layout:
    """Manifest for one table version: each bucket's base directory and subsequent increments."""

    schema: dict
    keys: list[str]
    homes: dict[str, list[int]]
    increments: list[str] = field(default_factory=list)
    touched: list[int] = field(default_factory=list)

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def buckets(self) -> int:
        return sum(map(len, self.homes.values()))

    def bucket(self) -> Column:
        if len(self.keys) == 1 and isinstance(
            self.columns[self.keys[0]].dataType, IntegralType
        ):
            bucket_key = coalesce(shiftright(self.keys[0], _RUN_BITS), lit(0))
        else:
            bucket_key = xxhash64(lit(0), *self.keys)
        return pmod(bucket_key, lit(self.buckets)).cast("int").alias(_BUCKET)


class Table:
    """A merge-on-read table of base Parquet files and increments, with atomic commits.

    A table with ``keys`` supports upserts; one without supports appends. The bucket count is the
    first writer's shuffle partition count. Only affected buckets are joined or rewritten.
    A write with the same ``label`` as the latest version is skipped, so replaying a batch after a
    restart is idempotent. Readers need only the path.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.partition_by = list(partition_by)
        self._listed: dict[str, DataFrame] = {}

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return latest_version(self.spark, self.path)

    def was_written_by(self, label: str | None) -> bool:
        """Return whether the latest version was written by the batch or run named ``label``."""
        return was_written_by(self.spark, self.path, label)

    def columns(self) -> list[str]:
        """Return the table's column names."""
        return self._layout().columns.names

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest snapshot, or version ``as_of``. Later writes don't affect the result."""
        layout = self._layout(as_of)
        return self._rows(layout, range(layout.buckets))

    def lookup(self, df: DataFrame, as_of: int | None = None) -> DataFrame:
        """Return rows matching the keys in ``df``, which is read repeatedly and best persisted."""
        layout = self._layout(as_of)
        keys_df = df.select(
            *[col(k).cast(layout.columns[k].dataType) for k in layout.keys]
        )
        buckets = _collect_bucket_ids(keys_df, layout)
        candidate_df = split_by_candidate_keys(
            self._base(layout, buckets), keys_df, layout.keys
        )[0]
        if layout.increments:
            upserts_df = split_by_candidate_keys(
                self._increments(layout), keys_df, layout.keys
            )[0]
            candidate_df = _apply_upserts(candidate_df, upserts_df, layout.keys)
        return _null_safe_join(candidate_df, keys_df, layout.keys, "left_semi")

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``rows``."""
        if not self.was_written_by(label):
            buckets = range(get_shuffle_partitions(self.spark) if self.keys else 1)
            layout = _Layout(rows.schema.jsonValue(), self.keys, {})
            self._write_base(rows, layout, buckets, FULL, label)

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append ``rows`` to a table without keys."""
        if self.keys:
            raise ValueError("A table with keys takes upserts, not appends")
        if self._takes_increment(rows, label):
            self._write_increment(rows, _APPEND, label)

    def upsert(
        self,
        rows: DataFrame,
        removed: DataFrame | None = None,
        label: str | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all rows with the same key, and delete ``removed`` keys."""
        if not self.keys:
            raise ValueError("A table without keys takes appends, not upserts")
        if not self._takes_increment(rows, label):
            return
        changes_df = rows.withColumn("_removed", lit(False))
        if removed is not None:
            tombstones_df = removed.select(*self.keys, lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write_increment(changes_df, _UPSERT, label)

    def sync(self, rows: DataFrame, label: str | None = None) -> None:
        """Sync the table to ``rows``, which must have unique keys, writing only the differences."""
        if self._takes_increment(rows, label):
            old_df, new_df = (
                df.select(
                    struct(*self.keys).alias("key"), struct(*rows.columns).alias(name)
                )
                for df, name in ((self.read(), "old"), (rows, "new"))
            )
            diff_df = old_df.join(new_df, "key", "full").filter("NOT old <=> new")
            value_cols = [
                f"new.{quoted(name)}" for name in rows.columns if name not in self.keys
            ]
            changes_df = diff_df.select(
                "key.*", *value_cols, isnull("new").alias("_removed")
            )
            self._write_increment(changes_df, _UPSERT, label)

    def accumulate(
        self,
        df: DataFrame,
        label: str | None = None,
        **agg_funcs: Callable[[str], Column],
    ) -> None:
        """Merge one row per key into the stored totals; ``agg_funcs`` overrides sum per column."""
        if self.latest() and not self.was_written_by(label):
            value_cols = [name for name in df.columns if name not in self.keys]
            df = checkpoint(df)
            grouped = self.lookup(df).unionByName(df).groupBy(*self.keys)
            df = grouped.agg(
                *[agg_funcs.get(name, F.sum)(name).alias(name) for name in value_cols]
            )
        self.upsert(df, label=label)

    def changes_between(
        self, since: int, until: int
    ) -> tuple[DataFrame, DataFrame] | None:
        """Return the before and after rows for keys upserted between two versions.

        Return None if the table was overwritten in between, or if version ``since`` has expired.
        """
        increments = []
        for version in committed_versions(self.spark, self.path, until):
            if version.number <= since or version.kind == FULL:
                break
            increments += [version.folder.name] * (version.kind == _UPSERT)
        if version.number != since:
            return None
        layout = self._layout(since)
        if not all(
            self._folder(name).exists() for name in [*layout.homes, *layout.increments]
        ):
            return None
        if not increments:
            return self._base(layout, []), self._base(layout, [])
        upserts_df = self._increments(replace(layout, increments=increments))
        return self.lookup(upserts_df, since), _get_active_records(
            upserts_df, layout.keys
        )

    def compact(self, whole: bool = False) -> None:
        """Compact increments into their buckets, or the table into one directory if ``whole``."""
        layout = self._layout()
        buckets = range(layout.buckets) if whole else layout.touched
        merged_df = self._rows(layout, buckets)
        self._write_base(merged_df, layout, buckets, COMPACTED, self.latest().label)

    def point_view(self, name: str) -> None:
        """Expose the current snapshot as catalog view ``name`` for SQL and dashboard tools."""
        layout = self._layout()
        if layout.increments or len(layout.homes) > 1:
            self.compact(whole=True)
        (base_dir,) = self._layout().homes
        columns = ", ".join(map(quoted, layout.columns.names))
        source = f"parquet.{quoted(self._folder(base_dir).uri())}"
        replace_view(self.spark, name, f"SELECT {columns} FROM {source}")

    def _folder(self, name: str) -> Location:
        return Location(self.spark, self.path) / name

    def _layout(self, as_of: int | None = None) -> _Layout:
        for version in committed_versions(self.spark, self.path, as_of):
            return _Layout(**json.loads((version.folder / _LAYOUT_FILE).read_text()))
        raise FileNotFoundError(f"No table has been written at {self.path}")

    def _rows(self, layout: _Layout, buckets: Collection[int]) -> DataFrame:
        """Read ``buckets`` with increments applied. They must include all of ``layout.touched``."""
        if not layout.increments:
            return self._base(layout, buckets)
        increments_df = self._increments(layout)
        if not layout.keys:
            return self._base(layout, buckets).union(increments_df)
        candidate_df, unmatched_df = split_by_candidate_keys(
            self._base(layout, layout.touched), increments_df, layout.keys
        )
        unchanged_df = self._base(layout, set(buckets).difference(layout.touched))
        return unchanged_df.union(unmatched_df).union(
            _apply_upserts(candidate_df, increments_df, layout.keys)
        )

    def _base(self, layout: _Layout, buckets: Collection[int]) -> DataFrame:
        reader = self.spark.read.schema(layout.columns.add(_BUCKET, "integer"))
        self._listed = {
            name: self._listed.get(name) or reader.parquet(self._folder(name).path)
            for name in layout.homes
        }
        base_dfs = []
        for name, bucket_ids in layout.homes.items():
            in_list = (
                ", ".join(map(str, sorted(set(bucket_ids).intersection(buckets))))
                or "NULL"
            )
            df = self._listed[name]
            base_dfs.append(
                df.filter(f"{_BUCKET} IN ({in_list})") if layout.keys else df
            )
        return reduce(DataFrame.unionByName, base_dfs).select(*layout.columns.names)

    def _increments(self, layout: _Layout) -> DataFrame:
        schema = layout.columns
        if layout.keys:
            schema = schema.add("_removed", "boolean").add("_version", "integer")
        paths = [self._folder(name).path for name in layout.increments]
        return self.spark.read.schema(schema).parquet(*paths)

    def _takes_increment(self, rows: DataFrame, label: str | None) -> bool:
        """Return False for a replayed label, or after writing ``rows`` as a new table's base."""
        if self.latest() is None:
            self.replace(rows, label)
            return False
        return not self.was_written_by(label)

    def _write_base(
        self,
        rows: DataFrame,
        layout: _Layout,
        buckets: Sequence[int],
        kind: str,
        label: str | None,
    ) -> None:
        retained = {
            name: sorted(set(ids).difference(buckets))
            for name, ids in layout.homes.items()
        }
        base_dirs = {name: ids for name, ids in retained.items() if ids}
        with new_version(
            self.spark, self.path, kind, label, builds_on=base_dirs
        ) as version:
            new_base_dirs = base_dirs | {version.folder.name: list(buckets)}
            layout = _Layout(layout.schema, layout.keys, new_base_dirs)
            partition_cols = self.partition_by
            if layout.keys:
                partition_cols = [_BUCKET, *partition_cols]
                rows = rows.select("*", layout.bucket()).hint(
                    "rebalance", *partition_cols
                )
            rows.write.partitionBy(*partition_cols).parquet(
                version.folder.path, compression=PARQUET_CODEC
            )
            _write_layout(version, layout)

    def _write_increment(self, rows: DataFrame, kind: str, label: str | None) -> None:
        layout = self._layout()
        rows = rows.withColumns(
            {f.name: col(f.name).cast(f.dataType) for f in layout.columns}
        )
        with new_version(self.spark, self.path, kind, label) as version:
            rows.withColumn("_version", lit(version.number)).write.parquet(
                version.folder.path
            )
            new_dirs = [version.folder.name]
            buckets = _collect_bucket_ids(
                self._increments(replace(layout, increments=new_dirs)), layout
            )
            increments = layout.increments + new_dirs
            touched = sorted({*layout.touched, *buckets})
            _write_layout(
                version, replace(layout, increments=increments, touched=touched)
            )
        self._compact_if_due()

    def _compact_if_due(self) -> None:
        layout = self._layout()
        if len(layout.increments) % _COMPACT_AFTER_INCREMENTS:
            return
        increment_bytes, base_bytes = (
            sum(self._folder(name).size() for name in dir_names)
            for dir_names in (layout.increments, layout.homes)
        )
        if (
            not layout.keys
            and increment_bytes >= len(layout.increments) * _LARGE_APPEND_BYTES
        ):
            return
        if (
            increment_bytes
            >= _COMPACTION_SIZE_RATIO
            * base_bytes
            * len(layout.touched)
            / layout.buckets
        ):
            self.compact()
        else:
            self._merge_increments(layout)

    def _merge_increments(self, layout: _Layout) -> None:
        df = self._increments(layout)
        label = self.latest().label
        with new_version(
            self.spark, self.path, COMPACTED, label, layout.homes
        ) as version:
            (_get_latest_records(df, layout.keys) if layout.keys else df).write.parquet(
                version.folder.path
            )
            _write_layout(version, replace(layout, increments=[version.folder.name]))


def _write_layout(version: Version, layout: _Layout) -> None:
    (version.folder / _LAYOUT_FILE).write_text(json.dumps(asdict(layout)))


def _collect_bucket_ids(rows: DataFrame, layout: _Layout) -> list[int]:
    if layout.buckets == 1:
        return [0]
    return [bucket for (bucket,) in rows.select(layout.bucket()).distinct().collect()]


def _apply_upserts(
    rows: DataFrame, upserts_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return _null_safe_join(rows, upserts_df, keys, "left_anti").union(
        _get_active_records(upserts_df, keys)
    )


def _get_latest_records(upserts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest_df = upserts_df.groupBy(*keys).agg(
        max_by(struct("*"), "_version").alias("row")
    )
    return latest_df.select("row.*")


def _get_active_records(upserts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        _get_latest_records(upserts_df, keys)
        .filter(~col("_removed"))
        .drop("_removed", "_version")
    )


def _null_safe_join(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe equality. The join directly follows the shuffle so AQE can split skew."""
    keys_df = right_df.select(*[col(key).alias(f"_{key}") for key in keys])
    return rows.join(
        keys_df, [col(key).eqNullSafe(col(f"_{key}")) for key in keys], how
    )
