"""Evaluation metrics for binary classifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crosstown.operators.frames import aggregate, quote_identifier
from crosstown.operators.ordering import with_sequence
from crosstown.scratch import store

# Clip probabilities to [epsilon, 1 - epsilon] so that a fully confident wrong prediction has a finite loss.
PROBABILITY_EPSILON = 1e-15


def log_loss_and_auc(
    scored: DataFrame,
    keys: Sequence[str],
    probability_col: str = "probability",
    label_col: str = "label",
) -> DataFrame:
    """Compute `n`, mean `log_loss` (natural log) and ROC `auc` per key, over the rows labelled 0 or 1.

    AUC is exact, with ties counted as 0.5. It is null unless both classes are present.
    """
    clipped = f"least(greatest(chance, {PROBABILITY_EPSILON!r}D), 1 - {PROBABILITY_EPSILON!r}D)"
    return aggregate(
        _rank_probabilities(scored, keys, probability_col, label_col),
        keys,
        n="sum(ones + zeros)",
        log_loss=f"try_divide(-sum(ones * ln({clipped}) + zeros * ln(1 - {clipped})), sum(ones + zeros))",
        auc="try_divide(sum(wins), double(sum(ones)) * sum(zeros))",
    )


def threshold_report(
    scored: DataFrame, probability_col: str = "probability", label_col: str = "label"
) -> DataFrame:
    """Compute counts, `precision` and `recall` at each `percent` threshold from 1 to 99, plus the overall `auc`.

    A row is predicted positive if its probability exceeds the threshold. Only rows labelled 0 or 1 are
    included. AUC is exact, with ties counted as 0.5. A metric is null if its denominator is zero.
    """
    single_group = scored.selectExpr(
        "0 AS model",
        f"{quote_identifier(probability_col)} AS chance",
        f"{quote_identifier(label_col)} AS label",
    )
    ranked = _rank_probabilities(single_group, ["model"], "chance", "label")
    # Bin each probability by the highest threshold it exceeds, correcting for rounding in the multiplication.
    nearest_percent = "int(round(100 * chance))"
    bins = aggregate(
        ranked.selectExpr(
            "*", f"{nearest_percent} - int(chance <= {nearest_percent} / 100) AS band"
        ),
        ["band"],
        ones="sum(ones)",
        zeros="sum(zeros)",
        wins="sum(wins)",
    )
    # Add an empty bin so that the report has 99 rows even for empty input.
    padded = bins.union(scored.sparkSession.sql("VALUES (0, 0L, 0L, 0D)"))
    totals = aggregate(
        padded.selectExpr("*", "explode(sequence(1, 99)) AS percent"),
        ["percent"],
        positives="sum(ones)",
        negatives="sum(zeros)",
        tp="sum(if(band >= percent, ones, 0))",
        fp="sum(if(band >= percent, zeros, 0))",
        wins="sum(wins)",
    )
    return totals.selectExpr(
        "* EXCEPT (wins)",
        "try_divide(tp, tp + fp) AS precision",
        "try_divide(tp, positives) AS recall",
        "try_divide(wins, double(positives) * negatives) AS auc",
    )


def _rank_probabilities(
    scored: DataFrame, keys: Sequence[str], probability_col: str, label_col: str
) -> DataFrame:
    """Count positives (`ones`) and negatives (`zeros`) per key and distinct probability (`chance`).

    `wins` is the row's contribution to the key's Mann-Whitney U statistic.
    """
    labelled = scored.selectExpr(
        *keys,
        f"{quote_identifier(probability_col)} AS chance",
        f"{quote_identifier(label_col)} AS label",
    )
    counts = aggregate(
        labelled,
        [*keys, "chance"],
        ones="count_if(label = 1)",
        zeros="count_if(label = 0)",
    )
    ranked = with_sequence(
        store(counts).frame, keys, ["chance"], weight="zeros", is_stored=True
    )
    return ranked.selectExpr("* EXCEPT (seq)", "ones * (seq - zeros / 2) AS wins")
