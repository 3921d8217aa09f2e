"""Checking numeric vectors and bringing them to one form.

A column of vectors may hold arrays, MLlib vectors, or `struct<dim, indices, entries>`, which is dense
where `indices` is null and sparse elsewhere. Sparse indices must be distinct and in range, but need not
be sorted.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from crosstown.functions.numbers import all_finite
from crosstown.operators.frames import quote_identifier


def filter_valid_vectors(
    frame: DataFrame,
    dim: int | None = None,
    column: str = "features",
    dense: bool = True,
) -> DataFrame:
    """Keep the rows whose vector is sound, has only finite components and, if `dim` is given, that many.

    The vector becomes an array of doubles, or without `dense` a struct that is sparse if it was.
    """
    indices, entries, size = (
        f"{quote_identifier(column)}.{field}" for field in ("indices", "entries", "dim")
    )
    sparse_fits = f"""size({indices}) = size({entries})
        AND size(array_distinct(array_compact({indices}))) = size({entries})
        AND coalesce(array_min({indices}) >= 0 AND array_max({indices}) < {size}, true)"""
    usable = frame.withColumn(column, vector_to_struct(frame, column)).filter(
        f"""{size} = {size if dim is None else dim} AND {all_finite(entries)}
        AND if({indices} IS NULL, size({entries}) = {size}, {sparse_fits})"""
    )
    scattered = f"""transform(array_repeat(0D, {size}), (zero, k) ->
        coalesce(get({entries}, int(array_position({indices}, k)) - 1), zero))"""
    return (
        usable.withColumn(
            column, F.expr(f"if({indices} IS NULL, {entries}, {scattered})")
        )
        if dense
        else usable
    )


def vector_to_struct(frame: DataFrame, column: str) -> Column:
    """Vectors of any form as `struct<dim, indices, entries>`."""
    vector = F.col(quote_identifier(column))
    kind = frame.schema[column].dataType
    if isinstance(kind, StructType):
        return vector
    if isinstance(kind, ArrayType):
        parts = F.array_size(vector), F.lit(None), vector
    else:
        fields = F.unwrap_udt(vector)
        parts = (
            F.coalesce(fields["size"], F.array_size(fields["values"])),
            fields["indices"],
            fields["values"],
        )
    kinds = {"dim": "int", "indices": "array<int>", "entries": "array<double>"}
    return F.struct(
        *(part.cast(kinds[name]).alias(name) for name, part in zip(kinds, parts))
    )


def as_ml_vectors(frame: DataFrame, column: str = "features") -> DataFrame:
    """Turn a column of sound vectors, if there is one, into MLlib's. Sparse vectors stay sparse."""
    kind = frame.schema[column].dataType if column in frame.columns else None
    vector = F.col(quote_identifier(column))
    if isinstance(kind, ArrayType):
        return frame.withColumn(column, array_to_vector(vector))
    if not isinstance(kind, StructType):
        return frame
    pairs = F.sort_array(
        F.arrays_zip(vector["indices"].alias("index"), vector["entries"].alias("entry"))
    )
    fields = {
        "type": F.lit(0),
        "size": vector["dim"],
        "indices": pairs["index"],
        "values": pairs["entry"],
    }
    # No function builds a sparse vector, but the JSON reader does.
    text = F.to_json(
        F.array(F.struct(*(value.alias(name) for name, value in fields.items())))
    )
    sparse = F.from_json(text, ArrayType(VectorUDT()))[0]
    is_dense = vector["indices"].isNull()
    return frame.withColumn(
        column, F.when(is_dense, array_to_vector(vector["entries"])).otherwise(sparse)
    )
