"""Mix sources to target weights by weighted sampling without replacement, using only DataFrame operations.

Each source first contributes as many full epochs as fit in its target size. To fill the remainder, every document gets
an exponentially distributed key divided by its quality weight (Efraimidis and Spirakis, 2006), and documents are
selected in key order while their cumulative size fits.

The sort and running sum operate on a narrow table, in slices of bounded size regardless of source size. They produce
one cutoff key per source, so the text does not need to be shuffled.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manyfit.llm.frames import PassthroughColumns
from manyfit.llm.text import WORD_PATTERN
from manyfit.operators.ordering import with_positions, with_running_aggregates
from manyfit.operators.partitioning import build_lookup_table
from manyfit.storage import materialize

_MIN_QUALITY = 1e-6


def word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def prose_quality_weight() -> Column:
    """Return a cheap quality weight that drops sharply as the fraction of digits and symbols in the text grows."""
    stripped_text = F.regexp_replace("text", r"[#$%&*+/0-9<=>@\[\\\]^_{|}~]", "")
    return F.pow(F.try_divide(F.octet_length(stripped_text), F.octet_length("text")), 8)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | Sequence[float],
    budget: float = 1.0,
    max_epochs: int = 1,
    quality: Column | None = None,
    size: Column | None = None,
    seed: int = 0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `keep` columns, `size`, its source's `source_size` and `target`, `taken` and `copies`.

    A document appears `copies` times in the mix and contributes `taken` to its source's target. A total of `budget`
    times the corpus size is allocated across sources by `weights`. Each source is capped at `max_epochs` times its
    size, and the excess is redistributed to the others by weight. A source misses its target by at most half a
    document. `weights` is either a mapping by name, where unlisted sources get zero, or a sequence cycled over the
    sources in code point order, nulls last. `size` defaults to the word count and `quality` to `prose_quality_weight`.

    Null text has size 0, and a null, NaN or non-positive quality gets the minimum weight. Sampling keys are seeded only
    by `seed`, id and text, so results are deterministic regardless of partitioning, and rows with the same id and text
    are sampled together or not at all. Result columns overwrite `keep` columns with the same name. Empty input produces
    empty output.
    """
    passthrough = PassthroughColumns(keep)
    mixed = _with_copies(
        docs, passthrough, weights, budget, max_epochs, quality, size, seed
    )
    mixed = mixed.withColumn("taken", F.col("size") * F.col("copies"))
    return passthrough.restore(
        mixed, "size", "source_size", "target", "taken", "copies"
    )


def sample_mix(
    docs: DataFrame,
    weights: Mapping[str, float] | Sequence[float],
    budget: float = 1.0,
    max_epochs: int = 1,
    quality: Column | None = None,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row of `docs` unchanged, repeated by the number of `copies` that `mix_sources` assigns it."""
    passthrough = PassthroughColumns(docs.columns)
    mixed = _with_copies(
        docs, passthrough, weights, budget, max_epochs, quality, size, seed
    )
    return passthrough.restore(
        mixed.selectExpr("*", "explode(array_repeat(0, CAST(copies AS int)))")
    )


def _with_copies(
    docs: DataFrame,
    passthrough: PassthroughColumns,
    weights: Mapping[str, float] | Sequence[float],
    budget: float,
    max_epochs: int,
    quality: Column | None,
    size: Column | None,
    seed: int,
) -> DataFrame:
    if budget < 0 or max_epochs < 1 or not weights:
        raise ValueError("give weights, a budget of 0 or more and at least one epoch")
    quality = (prose_quality_weight() if quality is None else quality).cast("double")
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    keyed = docs.select(
        *passthrough.columns(),
        # Wrap the source in a struct to make the join key null-safe.
        F.struct(
            F.isnull("source").alias("is_null"), F.col("source").alias("name")
        ).alias("source"),
        F.greatest(word_count() if size is None else size.cast("long"), F.lit(0)).alias(
            "size"
        ),
        (
            -F.log(uniform)
            / F.greatest(F.nanvl(quality, F.lit(0.0)), F.lit(_MIN_QUALITY))
        ).alias("key"),
    )
    key_sizes = materialize(
        keyed.groupBy("source", "key").agg(F.sum("size").alias("size"))
    )
    source_sizes = key_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = build_lookup_table(
        _with_target_sizes(_with_weights(source_sizes, weights), budget, max_epochs)
    )

    candidates = key_sizes.join(
        targets.filter("remainder > 0").select("source", "remainder"), "source"
    )
    cutoffs = (
        with_running_aggregates(candidates, ["source"], ["key"], sums={"words": "size"})
        .filter("words_before + size / 2 <= remainder")
        .groupBy("source")
        .agg(F.max("key").alias("cutoff"))
    )
    sampling_plan = build_lookup_table(cutoffs.join(targets, "source", "right"))
    return keyed.join(sampling_plan, "source").withColumn(
        "copies", F.expr("epochs + if(key <= cutoff, 1, 0)")
    )


def _with_weights(
    source_sizes: DataFrame, weights: Mapping[str, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_map = F.create_map(
            *map(
                F.lit,
                chain.from_iterable((name, float(w)) for name, w in weights.items()),
            )
        )
        weight = F.try_element_at(weight_map, F.col("source.name"))
    else:
        source_sizes = with_positions(source_sizes, [], ["source"])
        weight = F.get(
            F.lit([float(weight) for weight in weights]),
            (F.col("position") % len(weights)).cast("int"),
        )
    return source_sizes.select(
        "source", "source_size", F.greatest(weight, F.lit(0.0)).alias("weight")
    )


def _with_target_sizes(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Compute each source's `target` size, split into full `epochs` and a `remainder`.

    Targets are the weights times a common scale factor, capped at each source's limit (water-filling). Sources reach
    their caps in order of limit / weight. Each source yields a candidate scale, assuming exactly the sources before it
    are capped, and the largest candidate is the one that uses the full budget.
    """
    sources = sources.withColumn("most", F.col("source_size") * max_epochs)
    with_sort_key = sources.withColumn(
        "full_at", F.coalesce(F.try_divide("most", "weight"), F.lit(float("inf")))
    )
    sums = {"limits": "most", "weights": "weight", "sizes": "source_size"}
    running_totals = with_running_aggregates(
        with_sort_key, [], ["full_at", "source"], sums
    )
    remaining = F.col("sizes_total") * float(budget) - F.col("limits_before")
    scales = F.when(
        F.col("weight") > 0,
        F.try_divide(remaining, F.col("weights_total") - F.col("weights_before")),
    )
    scale = running_totals.agg(F.max(scales)).first()[0] or 0.0
    return (
        running_totals.withColumn(
            "target", F.least(F.col("most").cast("double"), F.col("weight") * scale)
        )
        .withColumn("epochs", F.expr("nvl(floor(try_divide(target, source_size)), 0)"))
        .selectExpr(
            "source",
            "source_size",
            "target",
            "epochs",
            "target - epochs * source_size AS remainder",
        )
    )
