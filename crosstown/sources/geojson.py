"""Read and write GeoJSON files as DataFrames.

Each JSON document is read by a single task and must fit in its memory. Store very large datasets as
multiple files or with one member per line (`lines=True`), which makes the files splittable.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstown.operators import features
from crosstown.operators.frames import (
    aggregate,
    fail_on_error,
    with_columns_evaluated_once,
)
from crosstown.operators.ordering import split_into_blocks, with_sequence
from crosstown.scratch import checkpoint_lookup
from crosstown.sources import filesystem


class CollectionSpec(NamedTuple):
    """A GeoJSON collection's type, member array key and allowed member types."""

    type: str
    key: str
    member_types: tuple[str, ...]

    @property
    def opening(self) -> str:
        return f'{{"type":"{self.type}","{self.key}":['


FEATURE_COLLECTION = CollectionSpec("FeatureCollection", "features", ("Feature",))
GEOMETRY_COLLECTION = CollectionSpec(
    "GeometryCollection", "geometries", tuple(features.NESTING_DEPTHS)
)
COLLECTION_SUFFIX = "]}"
# Approximate size of the serialized chunks sent to the task that writes a collection's file.
STRETCH_BYTES = 2**20


def read_geojson_features(
    spark: SparkSession,
    path: str,
    strict: bool = False,
    lines: bool = False,
    skip_other_files: bool = True,
) -> DataFrame:
    """Read valid features from Feature and FeatureCollection files.

    Columns: `file`, `pos` (zero-based within its document), `id`, `properties` and `geometry`. Malformed
    members are skipped, as are non-feature files by default. In strict mode, either fails the job.
    """
    members_df = _read_members(
        spark, path, FEATURE_COLLECTION, strict or not skip_other_files, lines
    )
    return features.filter_valid_features(features.parse_features(members_df), strict)


def read_geojson_geometries(
    spark: SparkSession, path: str, strict: bool = False, lines: bool = False
) -> DataFrame:
    """The readable geometries of bare geometry and GeometryCollection files: `file`, `pos`, `geometry`."""
    parsed_df = features.parse_geometries(
        _read_members(spark, path, GEOMETRY_COLLECTION, strict, lines)
    )
    if strict:
        return fail_on_error(
            parsed_df,
            "Unreadable geometry",
            "if(geometry IS NULL, concat(file, ' at ', pos), NULL)",
        )
    return parsed_df.filter("geometry IS NOT NULL")


def write_geojson_features(
    df: DataFrame, path: str, group_by: Sequence[str] = (), order_by: Sequence[str] = ()
) -> None:
    """Write `id`, `properties` and `geometry` as one Feature per line, or one collection per group."""
    _write_members(
        df, features.feature_json(), path, FEATURE_COLLECTION, group_by, order_by
    )


def write_geojson_geometries(
    df: DataFrame, path: str, group_by: Sequence[str] = (), order_by: Sequence[str] = ()
) -> None:
    """Write `geometry` as one bare geometry per line, or one collection per group."""
    _write_members(
        df, features.geometry_json(), path, GEOMETRY_COLLECTION, group_by, order_by
    )


def read_grouped_members(
    spark: SparkSession, path: str, kind: CollectionSpec, groups: str
) -> DataFrame:
    """Read collections partitioned by group, line by line, so files of any size are splittable.

    `groups` is the DDL schema of the partition columns. Adds `pos` (zero-based) and `member` (JSON text).
    Fails the job if a group does not contain exactly one complete collection.
    """
    if not filesystem.glob(spark, f"{path}/*=*"):
        return spark.createDataFrame([], f"{groups}, pos int, member string")
    lines = spark.read.schema(f"value string, {groups}").text(path)
    group_cols = lines.columns[1:]
    role_sql = f"""CASE WHEN value = '{kind.opening}' THEN 'opening' WHEN value = '{COLLECTION_SUFFIX}' THEN 'closing'
        WHEN endswith(value, ',') THEN 'member' ELSE 'last' END"""
    tagged_df = lines.selectExpr(
        *group_cols,
        "_metadata.file_name",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS line",
        f"{role_sql} AS role",
        "trim(TRAILING ',' FROM value) AS member",
    )
    numbered_df = with_sequence(
        tagged_df,
        group_cols,
        ["file_name", "file_block_start", "line"],
        following=["role", "file_name"],
    )
    valid_order_sql = """(seq = 1) = (role = 'opening') AND (role = 'last') = (next_role <=> 'closing')
        AND if(role = 'closing', next_role IS NULL, next_file_name <=> file_name)"""
    validated_df = fail_on_error(
        numbered_df,
        f"Not one whole {kind.type}",
        f"if({valid_order_sql}, NULL, file_name)",
    )
    return validated_df.filter("role IN ('member', 'last')").selectExpr(
        *group_cols, "int(seq - 2) AS pos", "member"
    )


def _read_members(
    spark: SparkSession, path: str, kind: CollectionSpec, strict: bool, lines: bool
) -> DataFrame:
    raw_df = spark.read.text(path, wholetext=not lines).selectExpr(
        "_metadata.file_path AS file", "value"
    )
    documents_df = features.with_json_list(
        raw_df.filter("value != ''") if lines else raw_df, "value", kind.key
    )
    member_types = ", ".join(map(repr, kind.member_types))
    # Objects of unknown type are parsed in full too, which also detects oversized members.
    document_json = F.expr(
        rf"if(type IN ({member_types}) OR type IS NULL AND value RLIKE r'\A\s*\{{', value, NULL)"
    )
    members_sql = f"""CASE WHEN type = '{kind.type}' THEN members
        WHEN try_variant_get(json, '$.type', 'string') IN ({member_types}) THEN array(json) END"""
    members_df = features.with_json(
        documents_df.withColumn("value", document_json), "value"
    ).withColumn("members", F.expr(members_sql))
    if strict:
        members_df = fail_on_error(
            members_df, f"Not a file of {kind.key}", "if(members IS NULL, file, NULL)"
        )
    return members_df.selectExpr(
        "file", "posexplode(coalesce(members, array())) AS (pos, json)"
    )


def _write_members(
    df: DataFrame,
    member_sql: str,
    path: str,
    kind: CollectionSpec,
    group_cols: Sequence[str],
    sort_cols: Sequence[str],
) -> None:
    """Write one member per line, wrapping each group as a collection in its own partition directory.

    Each group produces exactly one file. Large groups are sorted and serialized in parallel blocks, and
    a final task only concatenates the text. It streams to the file, so no group is held in memory.
    """
    serialized_df = df.selectExpr(
        *dict.fromkeys([*group_cols, *sort_cols]),
        f"coalesce({member_sql}, 'null') AS member",
    )
    if not group_cols:
        (serialized_df.orderBy(*sort_cols) if sort_cols else serialized_df).select(
            "member"
        ).write.text(path)
        return

    sort_cols = list(sort_cols) or ["member"]
    members_df, splits_df = split_into_blocks(serialized_df, group_cols, sort_cols)
    if splits_df is None:
        members_df = members_df.selectExpr(
            "*", "block AS first_block", "block AS last_block"
        ).repartition(*group_cols)
    else:
        block_ranges = aggregate(
            splits_df, group_cols, first_block="min(block)", last_block="max(block)"
        )
        block_ranges = checkpoint_lookup(
            block_ranges.select(
                F.struct(*group_cols).alias("group"), "first_block", "last_block"
            )
        )
        members_df = members_df.join(
            block_ranges.join_side, F.struct(*group_cols) == F.col("group"), "left"
        )
        members_df = members_df.fillna(0, ["first_block", "last_block"])

    window = (
        f"PARTITION BY {', '.join(group_cols)}, block ORDER BY {', '.join(sort_cols)}"
    )
    flagged_df = members_df.selectExpr(
        "*",
        f"block = first_block AND row_number() OVER ({window}) = 1 AS opens",
        f"block = last_block AND lead(block) OVER ({window}) IS NULL AS closes",
        f"sum(octet_length(member) + 1L) OVER ({window} ROWS UNBOUNDED PRECEDING) AS place",
    )
    line_sql = rf"concat(if(opens, '{kind.opening}\n', ''), member, if(closes, '\n{COLLECTION_SUFFIX}', ',')) AS line"
    chunks_df = aggregate(
        flagged_df.selectExpr(
            *group_cols,
            "block",
            f"place div {STRETCH_BYTES} AS stretch",
            "place",
            line_sql,
        ),
        [*group_cols, "block", "stretch"],
        text=r"array_join(sort_array(collect_list(struct(place, line))).line, '\n')",
    )
    partitioned_df = (
        chunks_df if splits_df is None else chunks_df.repartition(*group_cols)
    )
    partitioned_df.sortWithinPartitions(*group_cols, "block", "stretch").select(
        *group_cols, "text"
    ).write.partitionBy(*group_cols).text(path)
