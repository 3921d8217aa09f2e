"""Correlation matrices and independence tests over a column of vectors from `filter_valid_vectors`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstown.functions.significance import chi_square_p_value
from crosstown.operators.frames import aggregate, quote_identifier
from crosstown.operators.ordering import with_sequence
from crosstown.operators.skew import lookup_join
from crosstown.operators.vectors import vector_to_struct
from crosstown.scratch import store, checkpoint_lookup

MAX_CLASSES = 1000

_MOMENTS_SCHEMA = "i int, j int, n long, mean_i double, mean_j double, ij double, ii double, jj double"


def pearson_matrix(
    vectors: DataFrame, dim: int, features: str = "features"
) -> DataFrame:
    """Compute the Pearson correlation `corr` for every pair of components `i` and `j`.

    The diagonal is 1. Other entries are null if either component is constant.

    Each task reduces its vectors to centred moments, so the vectors are read once and not shuffled,
    and components far from zero keep their precision (Chan, Golub and LeVeque, 1979).
    """
    moments = (
        vectors.select(features)
        .toDF("features")
        .mapInArrow(
            lambda batches: _compute_partition_moments(batches, dim), _MOMENTS_SCHEMA
        )
    )
    shifted = moments.selectExpr(
        "*",
        *(
            f"mean_{c} - min(mean_{c}) OVER (PARTITION BY i, j) AS shift_{c}"
            for c in "ij"
        ),
    )

    def pooled_comoment_sql(a: str, b: str) -> str:
        between_partitions = f"sum(n * shift_{a} * shift_{b}) - sum(n * shift_{a}) * sum(n * shift_{b}) / sum(n)"
        return f"(sum({a}{b}) + ({between_partitions}))"

    ratio_sql = f"try_divide({pooled_comoment_sql('i', 'j')}, sqrt({pooled_comoment_sql('i', 'i')}) * sqrt({pooled_comoment_sql('j', 'j')}))"
    upper_triangle = aggregate(
        shifted, ["i", "j"], ratio=f"nanvl({ratio_sql}, NULL)"
    ).toDF("low", "high", "ratio")
    index_pairs = vectors.sparkSession.range(dim * dim).selectExpr(
        f"int(id div {dim}) AS i", f"int(id % {dim}) AS j"
    )
    return index_pairs.join(
        upper_triangle, F.expr("low = least(i, j) AND high = greatest(i, j)"), "left"
    ).selectExpr(
        "i",
        "j",
        "CASE WHEN i = j THEN 1D WHEN abs(ratio) > 1 THEN signum(ratio) ELSE ratio END AS corr",
    )


def spearman_matrix(
    vectors: DataFrame, dim: int, features: str = "features"
) -> DataFrame:
    """Compute the Spearman rank correlation matrix, giving tied values their average rank.

    Values are pre-aggregated before ranking, so a component skewed towards one value is cheap to
    rank. The distinct values of each component are ranked in parallel blocks.
    """
    vectors_with_id = store(
        vectors.select(F.monotonically_increasing_id(), features).toDF(
            "vector", "features"
        )
    ).frame
    entries = vectors_with_id.selectExpr(
        "vector", "posexplode(features) AS (component, value)"
    )
    cumulative_counts = with_sequence(
        entries.groupBy("component", "value").count(),
        ["component"],
        ["value"],
        weight="count",
    )
    ranks = checkpoint_lookup(
        cumulative_counts.selectExpr(
            "component", "value", "seq - (count - 1) / 2 AS rank"
        )
    )
    pivot_sql = ", ".join(f"max(if(component = {k}, rank, NULL))" for k in range(dim))
    rank_vectors = aggregate(
        lookup_join(entries, ranks, ["component", "value"]),
        ["vector"],
        features=f"array({pivot_sql})",
    )
    return pearson_matrix(rank_vectors, dim)


def chi_square_test(
    samples: DataFrame, label: str = "label", features: str = "features"
) -> DataFrame:
    """Test each `feature` for independence from the label, returning `statistic`, `dof` and `p_value`.

    Every distinct value is a category, with no limit on cardinality. No continuity correction is
    applied. Empty contingency table cells are included without being materialised: their terms sum
    to the total count minus the expected counts of the non-empty cells.
    """
    entries = samples.selectExpr(
        f"{quote_identifier(label)} AS label",
        f"posexplode({quote_identifier(features)}) AS (feature, value)",
    )
    return _chi_square_from_counts(
        store(
            aggregate(
                entries, ["feature", "value", "label"], observed="double(count(1))"
            )
        ).frame
    )


def label_association(
    samples: DataFrame, label: str = "label", features: str = "features"
) -> DataFrame:
    """Compute each feature's `chi_square_test` results, `nonzero` count and label correlation `corr`.

    Accepts dense or sparse vectors of any dimension. Zero entries are never materialised: their counts
    are derived by subtracting the non-zero counts from each label's row count. All-zero features are
    omitted, and `corr` is null if the feature or the label is constant.
    """
    vectors = samples.select(
        F.col(label).cast("double").alias("label"),
        vector_to_struct(samples, features).alias("v"),
    )
    entries = vectors.selectExpr(
        "label", "v.indices", "posexplode(v.entries) AS (place, value)"
    ).filter("value != 0")
    feature_values = entries.selectExpr(
        "label", "coalesce(indices[place], place) AS feature", "value"
    )
    nonzero_counts = store(
        aggregate(
            feature_values, ["feature", "value", "label"], observed="double(count(1))"
        )
    ).frame
    class_counts = vectors.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"A label may have at most {MAX_CLASSES} values.")
    class_counts_col = F.arrays_zip(
        *(
            F.lit([row[field] for row in class_counts]).cast("array<double>")
            for field in (0, 1)
        )
    )
    total_counts = (
        nonzero_counts.select("feature")
        .distinct()
        .select("feature", F.inline(class_counts_col).alias("label", "observed"))
    )
    signed_counts = total_counts.union(
        nonzero_counts.selectExpr("feature", "label", "-observed")
    )
    zero_counts = aggregate(
        signed_counts, ["feature", "label"], value="0D", observed="sum(observed)"
    ).filter("observed > 0")
    observed = store(nonzero_counts.unionByName(zero_counts)).frame

    def scaled_covariance_sql(a: str, b: str) -> str:
        return f"(sum(observed) * sum(observed * {a} * {b}) - sum(observed * {a}) * sum(observed * {b}))"

    ratio_sql = f"try_divide({scaled_covariance_sql('value', 'label')}, sqrt({scaled_covariance_sql('value', 'value')} * {scaled_covariance_sql('label', 'label')}))"
    corr_sql = f"if(min(value) < max(value) AND min(label) < max(label), nanvl({ratio_sql}, NULL), NULL)"
    summaries = aggregate(
        observed,
        ["feature"],
        nonzero="bigint(sum(if(value = 0, 0, observed)))",
        corr=corr_sql,
    )
    return _chi_square_from_counts(observed).join(summaries, "feature")


def _chi_square_from_counts(observed: DataFrame) -> DataFrame:
    value_totals = aggregate(
        observed,
        ["feature", "value"],
        with_value="sum(observed)",
        first_label="min(label)",
    )
    label_totals = aggregate(observed, ["feature", "label"], with_label="sum(observed)")
    feature_totals = aggregate(
        label_totals, ["feature"], total="sum(with_label)", labels="count(1)"
    )
    contingency_table = observed.join(value_totals, ["feature", "value"]).join(
        label_totals.join(feature_totals, "feature"), ["feature", "label"]
    )
    results = aggregate(
        contingency_table.selectExpr(
            "*", "with_value * with_label / total AS expected"
        ),
        ["feature"],
        filled="sum(power(observed - expected, 2) / expected)",
        empty="greatest(max(total) - sum(with_value * with_label) / max(total), 0D)",
        dof="int((count_if(label = first_label) - 1) * (max(labels) - 1))",
    ).selectExpr("feature", "if(dof = 0, 0D, filled + empty) AS statistic", "dof")
    return results.selectExpr(
        "*", f"{chi_square_p_value('statistic', 'dof')} AS p_value"
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch], dim: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's count, means and centred sums of products, with one row per pair `i < j`."""
    n = 0
    offset = None
    sums = np.zeros(dim)
    product_sums = np.zeros((dim, dim))
    for batch in batches:
        values = batch["features"].flatten().to_numpy().reshape(-1, dim)
        if offset is None:
            offset = np.median(values, axis=0)
        values = values - offset
        n += len(values)
        sums += values.sum(axis=0)
        product_sums += values.T @ values
    if n:
        mean = offset + sums / n
        comoments = product_sums - np.outer(sums, sums) / n
        i, j = (index.astype(np.int32) for index in np.triu_indices(dim, 1))
        yield pa.record_batch(
            {
                "i": i,
                "j": j,
                "n": np.full(len(i), n),
                "mean_i": mean[i],
                "mean_j": mean[j],
                "ij": comoments[i, j],
                "ii": comoments[i, i],
                "jj": comoments[j, j],
            }
        )
