"""Mix sources to target weights by upsampling and downsampling their documents. Pure Spark SQL.

Documents are not shuffled as long as the sources table is small enough to broadcast. That table is
never collected, so sources can be as fine-grained as web domains.

    weighted = assign_weights_by_name(compute_source_sizes(docs), {"books": 3, "web": 1})
    mixed = mix_documents(docs, compute_sampling_rates(weighted))
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.functions.chance import uniform_hash
from askmill.functions.columns import ColumnOrName, as_column, or_zero
from askmill.llm.texts import WORD_PATTERN
from askmill.operators.joins import adaptive_lookup_join
from askmill.operators.running import with_row_number, with_running_totals
from askmill.workspace import checkpoint, collect_scalar


def word_count(text: ColumnOrName = "text") -> Column:
    """Count the words in a text, returning 0 for null."""
    return or_zero(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


def draw_key() -> Column:
    """Return a document's sampling key: its id, or a hash of its text if the id is null."""
    return F.coalesce("doc_id", F.xxhash64("text"))


def compute_source_sizes(
    docs: DataFrame, size: ColumnOrName | None = None
) -> DataFrame:
    """Compute ``source_size`` per ``source`` (including null) as the sum of ``size``, by default the word count."""
    total = F.sum(word_count() if size is None else size)
    return docs.groupBy("source").agg(or_zero(total).alias("source_size"))


def assign_weights_by_name(
    sizes: DataFrame, weights: Mapping[str | None, float], default: float = 0.0
) -> DataFrame:
    """Add a ``weight`` column looked up by source name, falling back to ``default``."""
    weight_cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return sizes.withColumn("weight", F.coalesce(*weight_cases, F.lit(float(default))))


def assign_weights_round_robin(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each source a ``weight`` round-robin, with sources sorted in code-point order, nulls last."""
    weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
    numbered = with_row_number(sizes.orderBy(F.asc_nulls_last("source")))
    weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", "source_size", weight_array[weight_index].alias("weight")
    )


def compute_sampling_rates(
    weighted_sources: DataFrame, *, share: float = 1.0, most_repeats: int = 3
) -> DataFrame:
    """Return each ``source`` with its ``source_size``, ``target`` size and sampling ``rate`` (target / size).

    A fraction ``share`` of the corpus size is allocated to the sources by weight. Each target is capped at
    ``most_repeats`` times its source's size; the excess is redistributed by weight until no cap is
    exceeded. A source with no size or no weight has a target and rate of 0.
    """
    size = F.col("source_size")
    weight = F.greatest("weight", F.lit(0.0))
    max_size = size * float(most_repeats)
    sources = checkpoint(
        weighted_sources.select(
            "source", size, weight.alias("weight"), max_size.alias("ceiling")
        )
    )
    target = F.least("ceiling", F.col("weight") * _size_per_weight(sources, share))
    return sources.select(
        "source",
        size,
        target.alias("target"),
        or_zero(F.try_divide(target, size)).alias("rate"),
    )


def sample_copy_counts(
    docs: DataFrame, rates: DataFrame, *, by: ColumnOrName | None = None, seed: int = 0
) -> DataFrame:
    """Return each row as a ``document`` struct, with its source's ``rates`` columns and its number of ``copies``.

    A document gets ``floor(rate)`` copies, plus one more with probability equal to the rate's fractional
    part. Sampling uses a hash of the seed and ``by`` (``draw_key`` by default), so it is deterministic across
    reruns and task retries. Rows with the same id get the same random value, as do rows with a null id
    and identical text. A source missing from ``rates`` gets no copies.
    """
    # Wrap the source in a struct to make the join null-safe.
    join_key = F.struct("source").alias("key")
    sampling_key = draw_key() if by is None else as_column(by)
    keyed_docs = docs.select(
        join_key, sampling_key.alias("lot"), F.struct("*").alias("document")
    )
    docs_with_rates = adaptive_lookup_join(
        keyed_docs, rates.select(join_key, "*"), ["key"], spread_by=["lot"], how="left"
    )
    rate = or_zero("rate")
    copies = F.floor(rate) + (uniform_hash("lot", seed) < rate - F.floor(rate)).cast(
        "int"
    )
    return docs_with_rates.select(
        "document", *rates.columns, copies.cast("int").alias("copies")
    )


def mix_documents(
    docs: DataFrame, rates: DataFrame, *, by: ColumnOrName | None = None, seed: int = 0
) -> DataFrame:
    """Resample ``docs``, keeping all columns and emitting each row as many times as ``sample_copy_counts`` assigns.

    Null and empty texts add nothing to their source's size but are still sampled at its rate.
    """
    sampled = sample_copy_counts(docs, rates, by=by, seed=seed)
    return sampled.select(
        "document", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("document.*")


def _size_per_weight(sources: DataFrame, share: float) -> float:
    """Compute the size allocated per unit of weight after redistributing the excess of capped sources.

    This is water-filling: sources reach their caps in order of ``ceiling / weight``. Capping any prefix
    of that order and dividing the remainder among the other sources never overestimates the result,
    and the correct prefix gives the maximum.
    """
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    if not total_size or not total_weight:
        return 0.0
    active_sources = sources.filter(F.col("weight") > 0).withColumn(
        "room", F.col("ceiling") / F.col("weight")
    )
    running_totals = with_running_totals(
        active_sources,
        ["room", "source"],
        sums={"ceilings": "ceiling", "weights": "weight"},
    )
    remaining_size = share * total_size - (F.col("ceilings") - F.col("ceiling"))
    remaining_weight = F.greatest(
        total_weight - (F.col("weights") - F.col("weight")), F.col("weight")
    )
    return collect_scalar(running_totals, F.max(remaining_size / remaining_weight))
