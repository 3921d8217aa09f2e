"""Split XML files into records delimited by a start and an end tag."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstown.operators.frames import aggregate
from crosstown.scratch import checkpoint_lookup

# Uncompressed files up to this size are read whole. All others are read record by record.
WHOLE_FILE_BYTES = 8 * 2**20
COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"


def read_xml_records(spark: SparkSession, path: str | list[str], tag: str) -> DataFrame:
    """Read a directory or list of optionally compressed XML files into one (`file`, `record`) row per record.

    A record is the text from `<tag ` (with the space) through the next `</tag>`. Matching is textual, so a
    record need not be well-formed. A start tag with no later end tag in the same file is ignored.
    """
    use_record_reader = requires_record_reader()
    whole_files_df = spark.read.text(path, wholetext=True).filter(~use_record_reader)
    records_df = explode_xml_records(
        whole_files_df.selectExpr("_metadata.file_path AS file", "value"), "value", tag
    )
    chunks_df = spark.read.text(path, lineSep=f"</{tag}>").filter(use_record_reader)
    if chunks_df.isEmpty():
        return records_df

    # A compressed file's size does not give its text length, so count its end tags instead.
    start_delimited_df = spark.read.text(path, lineSep=f"<{tag} ").filter(
        _is_compressed()
    )
    end_tag_counts_df = start_delimited_df.groupBy(
        F.col("_metadata.file_path").alias("file")
    ).agg(F.sum(F.regexp_count("value", F.lit(rf"\Q</{tag}>\E"))).alias("end_tags"))
    return records_df.unionByName(
        _extract_records(
            _filter_terminated_chunks(chunks_df, end_tag_counts_df, tag), tag
        )
    )


def explode_xml_records(files: DataFrame, text: str, tag: str) -> DataFrame:
    """Explode a column of whole-file text into one row per `record`. `files` may be a streaming DataFrame."""
    passthrough_cols = [name for name in files.columns if name != text]
    split_df = files.select(
        *passthrough_cols, F.split(text, rf"\Q</{tag}>\E").alias("stretches")
    )
    terminated_df = split_df.selectExpr(
        *passthrough_cols,
        "explode(slice(stretches, 1, size(stretches) - 1)) AS stretch",
    )
    return _extract_records(terminated_df, tag)


def requires_record_reader() -> Column:
    """Return a file scan predicate matching files that may be too large to read whole."""
    return _is_compressed() | (F.col("_metadata.file_size") > WHOLE_FILE_BYTES)


def _is_compressed() -> Column:
    return F.col("_metadata.file_name").rlike(COMPRESSED_FILE_PATTERN)


def _extract_records(stretches: DataFrame, tag: str) -> DataFrame:
    """Replace `stretch`, the text before an end tag, with its `record`. Drop rows without a start tag."""
    start_pos = F.instr("stretch", f"<{tag} ")
    record = F.concat(F.substr("stretch", start_pos), F.lit(f"</{tag}>"))
    return stretches.filter(start_pos > 0).withColumn("record", record).drop("stretch")


def _filter_terminated_chunks(
    lines: DataFrame, end_tag_counts_df: DataFrame, tag: str
) -> DataFrame:
    """Keep only the chunks terminated by an end tag, given text read with that tag as `lineSep`.

    The reader also returns any text after a file's last end tag. A file has such a trailing chunk if and
    only if it has more chunks than end tags or, for an uncompressed file, its chunks plus one end tag each
    would exceed the file size.
    """
    indexed_df = lines.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_size",
        "struct(_metadata.file_block_start, monotonically_increasing_id() AS line) AS place",
        "value AS stretch",
    )
    end_tag_bytes = len(f"</{tag}>".encode())
    file_stats_df = aggregate(
        indexed_df,
        ["file", "file_size"],
        place="max(place)",
        lines="count(1)",
        closed_size=f"sum(octet_length(stretch) + {end_tag_bytes}L)",
    )
    trailing_df = file_stats_df.join(end_tag_counts_df, "file", "left").filter(
        "coalesce(lines > end_tags, closed_size > file_size)"
    )
    trailing_lookup = checkpoint_lookup(trailing_df.select("file", "place"))
    return indexed_df.join(
        trailing_lookup.join_side, ["file", "place"], "left_anti"
    ).select("file", "stretch")
