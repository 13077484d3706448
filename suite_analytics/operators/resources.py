"""Expected duration, CPU and memory of every run, from the months before it.

For each month, one model per metric is fitted on all runs of earlier months: an overall
level, then what a test, an environment, the size of the code change and the weekend add
to it, each fitted on what the ones before leave open and pulled towards zero when it has
few runs. Levels are means of ``asinh``, which grows like a logarithm, so a few extreme
runs barely move them, and effects are proportional.

Everything comes from counts and sums per month and kind of run (test, environment, change
size, weekend). These add up: the model of a later month needs no second look at the runs,
and a run never touches the model of its own month. The errors of a model on its own runs
follow exactly from the same sums, as all runs of a kind get the same prediction.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suite_analytics.session import reliable

METRICS = ("duration", "cpu_usage", "memory_usage")
FACTORS = ("test_case_id", "environment", "change_size", "weekend")


def _with_kind(runs: DataFrame) -> DataFrame:
    """Runs with their month and the two factors that are derived from the stored columns."""
    return runs.withColumns({
        "month": F.trunc("run_date", "month"),
        "change_size": F.when(F.col("lines_changed") > 0, F.ceil(F.log10(1 + F.col("lines_changed")))).otherwise(F.col("lines_changed") * 0),
        "weekend": F.dayofweek("run_date").isin(1, 7),
    })


def _sums(runs: DataFrame) -> DataFrame:
    """Count (``n``), sum (``y``), sum of squares (``yy``) and sum on the model's scale (``z``) per metric and kind of run."""
    sums = []
    for m in METRICS:
        value = F.when(F.abs(m) < float("inf"), F.col(m))
        sums += [F.count(value).alias(f"n_{m}"), F.sum(value).alias(f"y_{m}"), F.sum(value * value).alias(f"yy_{m}"),
                 F.sum(F.asinh(value)).alias(f"z_{m}")]
    return runs.where("month is not null").groupBy("month", *FACTORS).agg(*sums)


def _add_effects(kinds: DataFrame, effects: DataFrame, keys: list[str]) -> DataFrame:
    """Add fitted effects to the level (``fit``) of every kind of run; unknown values add nothing."""
    effects = effects.select(*keys, *[F.col(f"fit_{m}").alias(f"more_{m}") for m in METRICS])
    joined = kinds.join(effects, keys, "left")
    return joined.withColumns({f"fit_{m}": F.col(f"fit_{m}") + F.coalesce(f"more_{m}", F.lit(0.0)) for m in METRICS}).drop(
        *[f"more_{m}" for m in METRICS])


def predict_resource_use(runs: DataFrame, deviations: float = 3.0, few_runs: float = 5.0) -> DataFrame:
    """Every run with its three metrics, their predictions and whether it ``deviates``.

    A run deviates if a metric exceeds its prediction by more than ``deviations`` standard
    deviations of the errors that the model makes on the runs it was fitted on. An effect seen in
    ``few_runs`` runs counts half. Predictions are null for runs without a time and while no earlier
    month has a value of the metric; ``deviates`` is null without any prediction. Unseen tests
    and missing inputs get the prediction of the factors that are known. Infinite values are not
    fitted on.
    """
    runs = _with_kind(runs)
    cells = reliable(_sums(runs))
    # Calendar months of the history: a handful of rows a year.
    origins = F.broadcast(cells.select(F.col("month").alias("origin")).distinct())
    sums = [F.sum(c).alias(c) for c in cells.columns if c not in ("month", *FACTORS)]
    history = reliable(cells.join(origins, F.col("month") < F.col("origin")).groupBy("origin", *FACTORS).agg(*sums)) \
        .withColumnRenamed("origin", "month")

    overall = reliable(history.groupBy("month").agg(*[F.try_divide(F.sum(f"z_{m}"), F.sum(f"n_{m}")).alias(f"fit_{m}") for m in METRICS]))
    fitted, expected = history.join(overall, "month"), cells.select("month", *FACTORS).join(overall, "month")
    for factor in FACTORS:
        open_sum = lambda m: F.sum(F.coalesce(f"z_{m}", F.lit(0.0)) - F.col(f"n_{m}") * F.coalesce(f"fit_{m}", F.lit(0.0)))
        effects = reliable(fitted.where(F.col(factor).isNotNull()).groupBy("month", factor).agg(
            *[(open_sum(m) / (F.sum(f"n_{m}") + few_runs)).alias(f"fit_{m}") for m in METRICS]))
        fitted, expected = _add_effects(fitted, effects, ["month", factor]), _add_effects(expected, effects, ["month", factor])

    def spread(m: str):
        """Standard deviation of value minus prediction over all runs fitted on."""
        n, guess = F.col(f"n_{m}"), F.sinh(f"fit_{m}")
        error, square = F.col(f"y_{m}") - n * guess, F.col(f"yy_{m}") - 2 * guess * F.col(f"y_{m}") + n * guess * guess
        mean = F.try_divide(F.sum(error), F.sum(n))
        return F.sqrt(F.greatest(F.try_divide(F.sum(square), F.sum(n)) - mean * mean, F.lit(0.0))).alias(f"spread_{m}")

    spreads = fitted.groupBy("month").agg(*[spread(m) for m in METRICS])
    expected = reliable(expected.join(spreads, "month")).select(
        *[F.col(k).alias(f"of_{k}") for k in ("month", *FACTORS)],
        *[F.sinh(f"fit_{m}").alias(f"predicted_{m}") for m in METRICS], *[f"spread_{m}" for m in METRICS])
    same_kind = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in ("month", *FACTORS)])
    exceeds = [F.coalesce(F.col(m) > F.col(f"predicted_{m}") + deviations * F.col(f"spread_{m}"), F.lit(False)) for m in METRICS]
    return runs.join(expected, same_kind, "left").select(
        "execution_id", *METRICS, *[f"predicted_{m}" for m in METRICS],
        F.when(F.coalesce(*[f"predicted_{m}" for m in METRICS]).isNotNull(), reduce(lambda a, b: a | b, exceeds)).alias("deviates"))
