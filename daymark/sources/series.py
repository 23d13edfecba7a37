"""Align the three series of a decoded chart response by timestamp.

A *tick* is a timestamp present in all three series, with all of their values for it. A timestamp
occurring a, b and c times yields a*b*c samples, ordered by the values' positions. Most jobs need
only the count or the first sample, so the Cartesian product is built last and only on demand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.functions.columns import alias_columns
from daymark.functions.numbers import finite
from daymark.schemas import SAMPLE_MEASURES
from daymark.sources.charts import SAME_TIMES, SERIES, decode

_COMBINATION_COUNT_EXPR = " * ".join(
    f"bigint(size(tick.{measure}))" for measure in SAMPLE_MEASURES
)


def _zip_ticks_expr() -> str:
    """Build the ticks SQL for the common case: identical, sorted, unique timestamps."""
    values = ", ".join(
        f"array(chart.{name}[i][1]) AS {measure}" for name, measure in SERIES.items()
    )
    return (
        f"transform(prices_times, (time, i) -> struct(time AS timestamp_ms, {values}))"
    )


def _merge_ticks_expr() -> str:
    """Build the ticks SQL for the general case: sort all pairs and group them by timestamp."""
    pairs = " || ".join(
        f"""transform({name}_times, (time, i) -> struct(
                time AS time, {series_index} AS list, i AS position, chart.{name}[i][1] AS value))"""
        for series_index, name in enumerate(SERIES)
    )
    values = ", ".join(
        f"filter(run, pair -> pair.list = {series_index}).value AS {measure}"
        for series_index, measure in enumerate(SAMPLE_MEASURES)
    )
    # Transforming a one-element array binds the value to a variable, so it is evaluated only once.
    timestamp_groups = f"""
        transform(array(sort_array({pairs})), pairs -> transform(
            array(filter(sequence(0, size(pairs)),
                         i -> get(pairs, i - 1).time IS DISTINCT FROM get(pairs, i).time)),
            cuts -> transform(slice(cuts, 2, size(cuts)),
                              (stop, k) -> slice(pairs, cuts[k] + 1, stop - cuts[k]))))[0][0]"""
    candidate_ticks = f"transform({timestamp_groups}, run -> struct(run[0].time AS timestamp_ms, {values}))"
    return f"filter({candidate_ticks}, tick -> {_COMBINATION_COUNT_EXPR} > 0)"


_TICKS_EXPR = f"""CASE WHEN NOT sound THEN NULL
                  WHEN {SAME_TIMES} AND prices_times = sort_array(sample_times)
                      THEN {_zip_ticks_expr()}
                  ELSE {_merge_ticks_expr()} END"""


def ticks() -> Column:
    """Return sorted ticks (``timestamp_ms``, one array per measure); null for invalid responses."""
    return F.expr(_TICKS_EXPR)


def sample_count() -> Column:
    """Return the number of samples, or null if the response is invalid."""
    no_duplicates = " AND ".join(
        f"array_distinct({name}_times) = {name}_times" for name in SERIES
    )
    count_expr = f"aggregate({_TICKS_EXPR}, 0L, (total, tick) -> total + {_COMBINATION_COUNT_EXPR})"
    return F.expr(f"IF({no_duplicates}, array_size(sample_times), {count_expr})")


def first_samples() -> Column:
    """Return the first sample per timestamp, with that timestamp's ``low`` and ``high`` price."""

    def get_first_sample(tick: Column) -> Column:
        prices = F.transform(tick["price"], finite)
        return F.struct(
            tick["timestamp_ms"].alias("timestamp_ms"),
            *(finite(tick[measure][0]).alias(measure) for measure in SAMPLE_MEASURES),
            *alias_columns(low=F.array_min(prices), high=F.array_max(prices)),
        )

    return F.transform(ticks(), get_first_sample)


def explode_samples(responses: DataFrame, *keep: str) -> DataFrame:
    """Explode ``ticks`` into one row per sample, with a sequential, 0-based ``sample_no``.

    A tick's three arrays are exploded one at a time to avoid materializing their Cartesian product.
    """
    # Prefix sum of the ticks' sample counts, computed by adding values at offsets 1, 2, 4, ...
    running_totals_expr = f"""IF(forall(ticks, tick -> {_COMBINATION_COUNT_EXPR} = 1), array(), aggregate(
        sequence(0, int(log2(size(ticks)))),
        transform(ticks, tick -> {_COMBINATION_COUNT_EXPR}),
        (sums, step) -> transform(sums, (sum, i) -> sum + nvl(get(sums, i - (1 << step)), 0))))"""
    rows = responses.selectExpr(*keep, "ticks", f"{running_totals_expr} AS totals")
    rows = rows.selectExpr(
        *keep, "posexplode(arrays_zip(ticks, totals)) AS (tick_no, both)"
    )
    rows = rows.selectExpr(
        *keep, "both.ticks AS tick", "nvl(both.totals, tick_no + 1) AS total"
    )
    rows = rows.selectExpr(
        *keep,
        "tick.*",
        f"total - {_COMBINATION_COUNT_EXPR} AS _before",
        "0L AS _within",
    )
    for measure in SAMPLE_MEASURES:
        # The lambda keeps this out of whole-stage codegen, which would buffer all rows of a tick.
        values = F.posexplode(F.transform(measure, finite)).alias("_position", measure)
        other_columns = (
            name
            for name in rows.columns
            if name not in (measure, "_within", "_position")
        )
        rows = rows.withColumn("_within", F.col("_within") * F.size(measure))
        rows = rows.select(*other_columns, "_within", values)
        rows = rows.withColumn("_within", F.col("_within") + F.col("_position"))
    return rows.selectExpr(
        *keep,
        "int(_before + _within) AS sample_no",
        "timestamp_ms",
        "timestamp_millis(timestamp_ms) AS timestamp_utc",
        *SAMPLE_MEASURES,
    )


def extract_aligned_samples(payloads: DataFrame) -> DataFrame:
    """Return all samples from valid responses, matching pairs by timestamp rather than position."""
    samples = explode_samples(
        decode(payloads).withColumn("ticks", ticks()), "payload_id", "id"
    )
    return samples.select(
        "payload_id",
        "sample_no",
        "id",
        "timestamp_ms",
        "timestamp_utc",
        *SAMPLE_MEASURES,
    )


def profile_responses(decoded_responses: DataFrame, *keep: Column | str) -> DataFrame:
    """Return each response's validation result and, if it is valid, its counts and time range."""
    all_times = F.array_distinct(F.concat(*(f"{name}_times" for name in SERIES)))
    metrics = {
        "price_pairs": F.size("prices_times"),
        "cap_pairs": F.size("market_caps_times"),
        "volume_pairs": F.size("total_volumes_times"),
        "samples": sample_count(),
        "unmatched_times": F.size(all_times) - F.size("sample_times"),
        "first_ms": F.array_min("sample_times"),
        "last_ms": F.array_max("sample_times"),
    }
    metric_columns = (
        F.when(F.col("sound"), value).alias(name) for name, value in metrics.items()
    )
    return decoded_responses.select(
        "payload_id", "id", "verdict", *metric_columns, *keep
    )
