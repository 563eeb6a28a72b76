"""A versioned, merge-on-read Parquet table. Writes add numbered layers and never modify files.

    <path>/whole/layer=N             full snapshot as of layer N
    <path>/changes/layer=N           delta: the rows inserted or updated in layer N
    <path>/folded/layer=N/since=M    layers M to N compacted into one

A layer is committed once Spark writes its `_SUCCESS` marker, so an interrupted write leaves the
table unchanged. Concurrent writers are not supported. Large tables partition each layer by
`key_range=R`, so key lookups and compaction read only the affected ranges.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ordersieve.operators.lookup import join_null_safe, can_broadcast, measure_bytes
from ordersieve.operators.ranking import first_per_key
from ordersieve.sources import files
from ordersieve.sources.inputs import inline_rows

_WHOLE = "whole"
_CHANGES = "changes"
_FOLDED = "folded"
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "STATIC",
}
_PART_NAME = re.compile(r"(?:/since=(\d+))?(?:/key_range=(-?\d+))?$")
# Up to this many keys are pushed down to the Parquet reader so it can skip non-matching pages.
_MAX_PUSHDOWN_KEYS = 1_000
# Compaction includes an older part only if it is at most this many times the size of the newer ones.
_COMPACTION_RATIO = 4


def id_range_start(id_column: str) -> Column:
    """Return the start of an ID's range, which spans 2**20 IDs or 1/1024 of a power-of-two interval.

    The larger width applies, capping the range count at tens of thousands even for sparse IDs.
    """
    shift = f"greatest(20, length(bin(greatest({id_column}, ~{id_column}))) - 11)"
    return F.expr(f"ifnull(shiftleft(shiftright({id_column}, {shift}), {shift}), 0)")


class _Part(NamedTuple):
    """A directory containing one key range of layers `since` through `layer`."""

    layer: int
    since: int
    key_range: int
    kind: str
    folder: str


class LayeredTable:
    """A versioned table whose deltas are upserted by `keys`, or appended if there are no keys.

    `key_range` must derive a non-null integer from the key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        key_range: Column | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.partition_by = list(partition_by)
        self._ranging = (
            {} if key_range is None else {"key_range": key_range.cast("long")}
        )
        self._written_here: set[tuple[str, int]] = set()
        self._layers: dict[tuple[str, int], list[_Part]] = {}
        for kind in (_WHOLE, _CHANGES, _FOLDED):
            for marker in files.glob_paths(spark, f"{path}/{kind}/layer=*/_SUCCESS"):
                self._note(kind, int(marker.rpartition("layer=")[2].partition("/")[0]))

    @property
    def last_layer(self) -> int:
        """The latest committed layer number, or -1 if the table has never been written."""
        return max((layer for _, layer in self._layers), default=-1)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current table, or its state as of layer `as_of`."""
        return self.read_with_layer(as_of).drop("layer")

    def read_with_layer(self, as_of: int | None = None) -> DataFrame:
        """Like `read`, but include each row's layer number in a `layer` column."""
        return self._overlay(self._stacks(as_of).values())

    def read_keys(self, lookup_df: DataFrame, as_of: int | None = None) -> DataFrame:
        """Like `read`, but return only the rows whose keys occur in `lookup_df`.

        Other key ranges are pruned. Within the remaining ranges, small key sets are pushed down to
        the scan. Stored rows are shuffled for the join only if the keys are too large to broadcast.
        """
        keys_df, parts_by_range = lookup_df.select(*self.keys), self._stacks(as_of)
        if parts_by_range and self._ranging:
            lookup_ranges = {
                row[0]
                for row in keys_df.select(*self._ranging.values()).distinct().collect()
            }
            parts_by_range = {
                key_range: parts_by_range[key_range]
                for key_range in lookup_ranges & parts_by_range.keys()
            }
        versions_df = self._scan(
            part for range_parts in parts_by_range.values() for part in range_parts
        )
        if not parts_by_range:
            return versions_df.drop("layer")

        leading_key = F.col(self.keys[0])
        key_values = [
            row[0]
            for row in keys_df.select(leading_key)
            .distinct()
            .take(_MAX_PUSHDOWN_KEYS + 1)
        ]
        if len(key_values) <= _MAX_PUSHDOWN_KEYS:
            versions_df = versions_df.filter(
                leading_key.isNull() | leading_key.isin(set(key_values) - {None})
            )
        use_broadcast = can_broadcast(self.spark, measure_bytes(keys_df))
        distinct_keys = (
            F.broadcast(keys_df.distinct()) if use_broadcast else keys_df.distinct()
        )
        matched_df = join_null_safe(versions_df, distinct_keys, self.keys, "semi")
        if any(len(range_parts) > 1 for range_parts in parts_by_range.values()):
            matched_df = first_per_key(matched_df, self.keys, [F.desc("layer")])
        return matched_df.drop("layer")

    def changes(self) -> DataFrame:
        """Read all unexpired deltas written by `add`, with their layer number in `layer`."""
        parts = (part for parts in self._layers.values() for part in parts)
        return self._scan(part for part in parts if part.kind == _CHANGES)

    def written_by(self, layer: int) -> DataFrame:
        """Read the rows written by a single call to `add` or `replace`."""
        kind = _CHANGES if (_CHANGES, layer) in self._layers else _WHOLE
        return self._scan(self._layers[kind, layer]).drop("layer")

    def add(self, df: DataFrame, layer: int | None = None) -> int:
        """Write `df` as a delta and return its layer number. Keys must be unique within `df`."""
        return self._write(_CHANGES, df, layer)

    def replace(self, df: DataFrame, layer: int | None = None) -> int:
        """Write `df` as a full snapshot of the table and return its layer number."""
        return self._write(_WHOLE, df, layer)

    def fold(self, after: int = 1) -> None:
        """Compact the deltas in each key range once at least `after` of them have accumulated.

        A range's older parts are included only while they are not much larger than the data being
        compacted, so both write amplification and the number of remaining parts are logarithmic.
        """
        last_non_delta_layer = max(
            (layer for kind, layer in self._layers if kind != _CHANGES), default=-1
        )
        if sum(layer > last_non_delta_layer for _, layer in self._layers) < after:
            return
        compaction_groups = [
            parts for parts in map(self._foldable, self._stacks().values()) if parts
        ]
        map_entries = ", ".join(
            f"{parts[0].key_range}L, {parts[0].since}" for parts in compaction_groups
        )
        since = F.expr(f"cast(map({map_entries}) AS map<long, long>)")[
            self._ranging.get("key_range", 0)
        ]
        self._write(
            _FOLDED, self._overlay(compaction_groups), self.last_layer, since=since
        )

    def expire(self, keep: int) -> None:
        """Delete parts written by this instance that the last `keep` layers no longer need.

        Parts written by earlier runs are never deleted here; use `superseded` to list them.
        """
        for (kind, layer), obsolete_parts in self._superseded(
            self.last_layer - keep
        ).items():
            if (kind, layer) not in self._written_here:
                continue
            remaining = [
                part
                for part in self._layers.pop((kind, layer))
                if part not in obsolete_parts
            ]
            for part in obsolete_parts:
                files.remove(self.spark, part.folder)
            if remaining:
                self._layers[kind, layer] = remaining
            else:
                files.remove(self.spark, self._folder(kind, layer))
                self._written_here.remove((kind, layer))

    def superseded(self) -> list[str]:
        """List the data directories that the current table version no longer needs."""
        return [
            p.folder
            for parts in self._superseded(self.last_layer).values()
            for p in parts
        ]

    def _superseded(self, as_of: int) -> dict[tuple[str, int], set[_Part]]:
        """Map each layer before `as_of` to its parts that no read at or after `as_of` needs."""
        live_parts = {
            part for range_parts in self._stacks(as_of).values() for part in range_parts
        }
        obsolete_by_layer = {
            key: set(parts) - live_parts
            for key, parts in self._layers.items()
            if key[1] < as_of
        }
        # Keep the latest snapshot, even if empty, while it still masks earlier layers.
        if any(layer < self._base(as_of) for _, layer in self._layers):
            obsolete_by_layer.pop((_WHOLE, self._base(as_of)), None)
        return obsolete_by_layer

    def _folder(self, kind: str, layer: int) -> str:
        return f"{self.path}/{kind}/layer={layer}"

    def _note(self, kind: str, layer: int) -> None:
        """Register a committed layer and its parts."""
        partition_glob = "/since=*" * (kind == _FOLDED) + "/key_range=*" * bool(
            self._ranging
        )
        parts = self._layers[kind, layer] = []
        for part_dir in files.glob_paths(
            self.spark, self._folder(kind, layer) + partition_glob
        ):
            since, key_range = _PART_NAME.search(part_dir).groups()
            parts.append(
                _Part(layer, int(since or layer), int(key_range or 0), kind, part_dir)
            )

    def _base(self, as_of: int) -> int:
        return max(
            (n for kind, n in self._layers if kind == _WHOLE and n <= as_of), default=-1
        )

    def _stacks(self, as_of: int | None = None) -> dict[int, list[_Part]]:
        """Map each key range to its live parts as of layer `as_of`, oldest first."""
        as_of = self.last_layer if as_of is None else as_of
        base_layer = self._base(as_of)
        parts = (
            p
            for parts in self._layers.values()
            for p in parts
            if base_layer <= p.layer <= as_of
        )
        parts_by_range = defaultdict(list)
        for part in sorted(
            parts, key=lambda p: (p.layer, p.kind == _FOLDED), reverse=True
        ):
            range_parts = parts_by_range[part.key_range]
            if not range_parts or part.layer < range_parts[0].since:
                range_parts.insert(0, part)
        return dict(parts_by_range)

    def _foldable(self, range_parts: list[_Part]) -> list[_Part]:
        selected_parts, total_bytes = [], 0
        if range_parts[-1].kind != _CHANGES:
            return selected_parts
        for part in reversed(range_parts):
            part_bytes = files.size(self.spark, part.folder)
            if part.kind != _CHANGES and part_bytes > _COMPACTION_RATIO * total_bytes:
                break
            selected_parts = [part, *selected_parts]
            total_bytes = total_bytes + part_bytes
        return selected_parts

    def _overlay(self, part_groups: Iterable[list[_Part]]) -> DataFrame:
        """Return the latest row per key without sorting the base parts, usually most of the data."""
        passthrough_parts = []
        base_parts = []
        delta_parts = []
        for range_parts in part_groups:
            if self.keys and len(range_parts) > 1:
                base_parts.append(range_parts[0])
                delta_parts += range_parts[1:]
            else:
                passthrough_parts += range_parts
        if not delta_parts:
            return self._scan(passthrough_parts)
        latest_df = delta_df = self._scan(delta_parts)
        if len(delta_parts) > len(base_parts):
            latest_df = first_per_key(delta_df, self.keys, [F.desc("layer")])
        unchanged_df = join_null_safe(
            self._scan(base_parts), delta_df, self.keys, "left_anti"
        )
        return (
            self._scan(passthrough_parts)
            .unionByName(unchanged_df)
            .unionByName(latest_df)
        )

    def _scan(self, parts: Iterable[_Part]) -> DataFrame:
        schema = StructType([*self.schema, StructField("layer", LongType())])
        dirs_by_base_path = defaultdict(list)
        for part in parts:
            dirs_by_base_path[f"{self.path}/{part.kind}"].append(part.folder)
        reader = self.spark.read.schema(schema)
        scans = [
            reader.option("basePath", base_path)
            .parquet(*part_dirs)
            .select(schema.names)
            for base_path, part_dirs in dirs_by_base_path.items()
        ]
        return (
            reduce(DataFrame.union, scans)
            if scans
            else inline_rows(self.spark, [], schema)
        )

    def _write(
        self, kind: str, df: DataFrame, layer: int | None, **partition_exprs: Column
    ) -> int:
        layer = self.last_layer + 1 if layer is None else layer
        output_df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        output_df = output_df.withColumns(partition_exprs | self._ranging)
        partition_columns = [*partition_exprs, *self._ranging, *self.partition_by]
        # Splitting a skewed range requires adaptive execution, which is off in stateful streams.
        if (
            partition_columns
            and df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        ):
            output_df = output_df.hint("rebalance", *partition_columns)
        if partition_columns:
            output_df = output_df.sortWithinPartitions(*partition_columns, *self.keys)
        writer = output_df.write.mode("overwrite").options(**_WRITE_OPTIONS)
        writer.partitionBy(*partition_columns).parquet(self._folder(kind, layer))
        self._written_here.add((kind, layer))
        self._note(kind, layer)
        return layer
