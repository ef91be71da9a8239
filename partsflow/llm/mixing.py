"""Mix sources to target weights using entropy balancing, implemented entirely in Spark SQL.

Each document gets a sampling *rate*: its expected number of copies in the mix. Among all rates that meet
each source's target word count without exceeding ``max_copies``, those closest to 1 in relative entropy are

    rate = min(max_copies, exp(tilt * size))

with one dual variable ``tilt`` per source (Hainmueller, 2012). Short documents therefore stay near one copy,
while long ones absorb most of the adjustment. The tilts are solved with Newton's method, using one aggregation
per iteration. Rates are then rounded to integer copy counts by Pareto order sampling (Rosén, 1997).

The result is a *plan* with one row per source, from which any document's copy count can be computed without
shuffling its text. Sources are never collected to the driver, so high-cardinality sources such as web domains work.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partsflow.llm.documents import document_id
from partsflow.operators.joins import null_safe_join
from partsflow.operators.ordering import with_window_columns
from partsflow.sources.scratch import Scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Newton's method stops when the expected word count is within half a word, or this relative tolerance, of the target.
TOLERANCE = 1e-6
_PRIORITY_RANGE = 2**52


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    sources = (
        docs.select(_source())
        .distinct()
        .selectExpr("*", "source IS NULL AS last", "1L AS one")
    )
    numbered = with_window_columns(
        sources, [], ["last", "source"], running_sum={"number": "one"}
    )
    weights = F.lit([float(weight) for weight in pattern])
    return numbered.select(
        "source",
        weights[((F.col("number") - 1) % len(pattern)).cast("int")].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Build a plan that allocates ``budget`` times the total word count of ``docs`` across sources by ``weight``.

    Each target is capped at ``max_copies`` times the source's size, and the excess is redistributed by weight.
    A null ``source`` is treated as a regular source. Sources without a positive weight get no allocation, and
    multiple weights for one source are summed. The word count sampled from a source differs from its target by
    at most half the size of one of its documents. The plan is deterministic for a given input and ``seed``.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "The budget must not be negative, and at least one copy must be allowed"
        )
    with Scratch(docs.sparkSession) as scratch:
        doc_sizes = scratch.store(docs.select(*_sampling_columns()))
        histogram = scratch.store(
            doc_sizes.groupBy("source", "size").agg(F.expr("count(*) AS n_docs"))
        )
        sources = histogram.groupBy("source").agg(
            F.expr("sum(n_docs * size) AS source_size"),
            F.expr("min(nullif(size, 0)) AS smallest"),
            F.expr(f"{_PRIORITY_RANGE} DIV ceil(sqrt(sum(n_docs))) + 1 AS band_width"),
        )
        source_weights = (
            weights.filter("weight > 0")
            .groupBy(_source())
            .agg(F.expr("sum(double(weight)) AS weight"))
        )
        sources = scratch.store(
            null_safe_join(sources, source_weights, ["source"], "left").fillna(
                {"weight": 0.0}
            )
        )
        sources = _with_targets(sources, budget, max_copies).withColumns(
            {"max_copies": F.lit(max_copies), "seed": F.lit(seed).cast("long")}
        )
        plan = _with_tilts(sources, histogram, scratch)
        plan = null_safe_join(
            plan, _compute_cutoffs(doc_sizes, plan, scratch), ["source"], "left"
        ).fillna({"cutoff": _PRIORITY_RANGE + 1})
        return scratch.keep(plan.drop("smallest", "band_width"))


def assign_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` for each row.

    ``size`` is the word count. Null or blank text has size 0 and gets no copies. Duplicate rows (same id,
    source and text) each get the same copy count, and are treated as one document of their combined size
    in the error bound on the target. A null id is treated as a regular id.
    """
    with_rates = _with_priority(
        null_safe_join(
            docs.select(document_id(), *_sampling_columns()), plan, ["source"]
        )
    )
    return with_rates.select(
        "doc_id", "source", "size", "source_size", "target", "rate", _copy_count()
    )


def resample_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by its copy count under ``plan``, preserving all columns."""
    with_rates = _with_priority(
        null_safe_join(
            docs.select(F.struct("*").alias("row"), *_sampling_columns()),
            plan,
            ["source"],
        )
    )
    return with_rates.select(F.inline(F.array_repeat("row", _copy_count())))


def _source() -> Column:
    return F.col("source").cast("string")


def _sampling_columns() -> list[Column]:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    word_count = F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")
    return [
        _source(),
        word_count.alias("size"),
        F.xxhash64(document_id(), text).alias("draw"),
    ]


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: increase the words per unit of weight until no more sources hit their cap."""
    cap = F.col("source_size") * float(max_copies)
    allocation, prev_n_capped = F.lit(0.0), None
    while True:
        is_capped = allocation >= cap
        total_words, capped_words, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(is_capped),
        ).first()
        if not uncapped_weight or (
            prev_n_capped is not None and n_capped <= prev_n_capped
        ):
            return sources.withColumn("target", F.least(allocation, cap))
        allocation = (
            (budget * total_words - (capped_words or 0))
            * F.col("weight")
            / uncapped_weight
        )
        prev_n_capped = n_capped


def _sampling_rate() -> Column:
    return F.expr("""
        CASE WHEN size = 0 OR target = 0 THEN 0D
             WHEN target >= max_copies * source_size THEN max_copies
             ELSE least(max_copies, exp(tilt * size)) END
    """)


def _with_tilts(
    sources: DataFrame, histogram: DataFrame, scratch: Scratch
) -> DataFrame:
    """Solve for each source's ``tilt``.

    The gradient of the dual is the expected word count minus the target. The Hessian is diagonal because each
    document has one source, and ``curvature`` holds that diagonal. Newton steps use the log of the word count,
    which is closer to linear, and fall back to bisection if they would leave the interval bracketing the root.
    """

    def exact_sum(expr: str) -> Column:
        # Decimal addition is order-independent, so the iterations are reproducible across runs.
        return F.expr(f"double(sum(CAST({expr} AS decimal(38, 9))))")

    state = sources.selectExpr(
        "*",
        "0D AS tilt",
        "least(0D, 2 * ln(try_divide(target, source_size)) / smallest) AS low",
        "2 * ln(max_copies) / smallest AS high",
    )
    state_columns = state.columns
    while True:
        moments = (
            null_safe_join(histogram, state, ["source"])
            .withColumn("rate", _sampling_rate())
            .groupBy(*state_columns)
            .agg(
                exact_sum("rate * size * n_docs").alias("words"),
                exact_sum(
                    "IF(rate < max_copies, rate * size * size * n_docs, 0)"
                ).alias("curvature"),
            )
        )
        bracketed = moments.selectExpr(
            *sources.columns,
            "tilt",
            "IF(words < target, tilt, low) AS low",
            "IF(words > target, tilt, high) AS high",
            "tilt + ln(try_divide(target, words)) * try_divide(words, curvature) AS newton",
            f"abs(words - target) <= greatest(0.5D, {TOLERANCE}D * target) AS solved",
        )
        next_tilt = "CASE WHEN solved THEN tilt WHEN newton > low AND newton < high THEN newton ELSE (low + high) / 2 END"
        next_state = scratch.store(bracketed.withColumn("tilt", F.expr(next_tilt)))
        state = next_state.select(*state_columns)
        if next_state.filter("NOT solved").isEmpty():
            return state.drop("low", "high")


def _with_priority(df: DataFrame) -> DataFrame:
    """Add ``rate`` and the Pareto sampling ``priority``. Rows with lower values have their rate rounded up first."""
    uniform_draw = F.expr(
        f"(pmod(xxhash64(draw, seed), {_PRIORITY_RANGE}) + 0.5D) / {_PRIORITY_RANGE}"
    )
    return (
        df.withColumns({"rate": _sampling_rate(), "chance": uniform_draw})
        .withColumn("fraction", F.expr("nullif(rate - floor(rate), 0)"))
        .withColumn("against", F.expr("chance * (1 - fraction)"))
        .withColumn(
            "priority",
            F.expr(
                f"floor({_PRIORITY_RANGE} * against / (against + fraction * (1 - chance)))"
            ),
        )
    )


def _copy_count() -> Column:
    return F.expr("int(floor(rate)) + IF(priority < cutoff, 1, 0)").alias("copies")


def _compute_cutoffs(
    doc_sizes: DataFrame, plan: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute each source's ``cutoff``: the priority at which rounding up starts moving the total away from the target.

    The n documents of a source are aggregated into sqrt(n) priority bands, and only the band where the target
    is reached is sorted. This limits each task to a small fraction of a source, however large the source is.
    """
    banded = _with_priority(null_safe_join(doc_sizes, plan, ["source"])).withColumn(
        "band", F.expr("priority DIV band_width")
    )
    source_window = Window.partitionBy("source")
    band_totals = banded.groupBy("source", "target", "band_width", "band").agg(
        F.expr("sum(floor(rate) * size) AS certain"),
        F.expr("sum(IF(priority IS NULL, 0, size)) AS waiting"),
    )
    shortfall = F.greatest(
        F.lit(0.0), F.col("target") - F.sum("certain").over(source_window)
    )
    preceding_words = F.sum("waiting").over(source_window.orderBy("band")) - F.col(
        "waiting"
    )
    cutoff_bands = scratch.store(
        band_totals.withColumn("lacking", shortfall - preceding_words)
        .filter("lacking >= 0 AND lacking < waiting")
        .select("source", "band", "lacking")
    )
    candidates = (
        null_safe_join(banded, cutoff_bands, ["source", "band"])
        .groupBy(
            "source",
            "lacking",
            "priority",
            F.expr("(band + 1) * band_width").alias("band_end"),
        )
        .agg(F.expr("sum(size) AS waiting"))
    )
    overshoots = F.sum("waiting").over(source_window.orderBy("priority")) - F.col(
        "waiting"
    ) / 2 > F.col("lacking")
    cutoffs = candidates.select(
        "source",
        F.when(overshoots, F.col("priority"))
        .otherwise(F.col("band_end"))
        .alias("cutoff"),
    )
    return cutoffs.groupBy("source").agg(F.min("cutoff").alias("cutoff"))
