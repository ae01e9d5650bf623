"""Corpus resampling to target token shares using iterative proportional fitting (raking).

Documents are aggregated into *cells*, one per combination of the target columns (such as source,
language and topic). Raking scales the cells to each marginal target in turn until all are met,
which changes the distribution as little as the targets allow. Only DataFrame functions are used.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.columns import ColumnOrName, as_column, sum_or_zero
from cardsieve.functions.draws import DEFAULT_SEED, uniform
from cardsieve.llm.rows import bind_once, unwrap_rows, wrap_rows
from cardsieve.llm.scratch import ScratchDir, kept

# Prevents weight overflow when a level cannot reach its target.
_MAX_WEIGHT = 1e100
# Headroom reserved in levels without explicit weights, so other targets can still adjust them.
_LEEWAY = 0.25


@dataclass(frozen=True)
class MixTarget:
    """Target token shares for the levels of ``column``. Null is treated as its own level.

    ``weights`` sets relative shares explicitly, on any scale. Unlisted levels get zero weight, and
    levels missing from the corpus are ignored. If omitted, each level's current share is raised to
    ``exponent``: 1 preserves the shares, and 0 makes them as uniform as the small levels allow.
    """

    column: ColumnOrName
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if any(weight < 0 for weight in (self.weights or {}).values()):
            raise ValueError("weights must not be negative")

    def weight(self, level: Column, tokens: Column) -> Column:
        """Return the unnormalized weight of a level with the given token count."""
        if self.weights is None:
            return F.pow(tokens, self.exponent)
        by_name = {
            name: float(weight)
            for name, weight in self.weights.items()
            if name is not None
        }
        names = F.lit(list(map(str, by_name))).cast("array<string>")
        weight_map = F.map_from_arrays(
            names, F.lit(list(by_name.values())).cast("array<double>")
        )
        level_weight = F.coalesce(F.try_element_at(weight_map, level), F.lit(0.0))
        return F.when(level.isNull(), float(self.weights.get(None, 0))).otherwise(
            level_weight
        )


def word_count(text: ColumnOrName) -> Column:
    """Count whitespace-delimited words, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def vocabulary_topic(
    text: ColumnOrName, topics: int = 8, min_letters: int = 7
) -> Column:
    """Derive a proxy topic for unlabelled corpora, or null if the text has no long words.

    Long words are hashed into ``topics`` buckets, and each text is assigned its most frequent
    bucket, with ties broken by lowest index. Texts dominated by the same terms share a topic.
    """
    words = F.regexp_extract_all(text, F.lit(rf"\p{{L}}{{{min_letters},}}"), 0)
    word_buckets = F.transform(
        words, lambda word: F.pmod(F.hash(F.lower(word)), F.lit(topics))
    )

    def most_frequent_bucket(buckets: Column) -> Column:
        other_counts = [
            F.size(F.array_remove(buckets, topic)) for topic in range(topics)
        ]
        sort_keys = F.array(
            *(n.cast("long") * topics + topic for topic, n in enumerate(other_counts))
        )
        return F.when(
            F.size(buckets) > 0, (F.array_min(sort_keys) % topics).cast("int")
        )

    return bind_once(word_buckets, most_frequent_bucket)


def _levels(targets: Sequence[MixTarget]) -> Column:
    return F.array(*(as_column(target.column).cast("string") for target in targets))


def _cell_key(levels: Column) -> Column:
    return F.xxhash64(F.to_json(levels))


def _with_marginal_target(
    cells: DataFrame,
    axis: int,
    target: MixTarget,
    budget: float,
    max_rate: float,
    scratch: ScratchDir,
) -> DataFrame:
    """Add the join key ``level_N`` and target token count ``goal_N`` of each cell's level."""
    join_key = f"level_{axis}"
    level = F.col("levels")[axis]
    cells = cells.withColumn(join_key, _cell_key(F.array(level)))
    totals = cells.groupBy(join_key, level.alias("name")).agg(
        F.sum("tokens").alias("tokens")
    )
    weight = target.weight(F.col("name"), F.col("tokens"))
    levels = scratch.store_state(totals.withColumn("weight", weight))

    # Redistribute excess budget from capped levels until no more levels reach capacity.
    capacity = F.col("tokens") * (max_rate if target.weights is None else math.inf)
    scale, prev_scale = 0.0, -1.0
    while scale > prev_scale * (1 + 1e-9):
        is_capped = F.col("weight") * scale >= capacity
        allocated, uncapped_weight = levels.agg(
            sum_or_zero(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        scale, prev_scale = (
            (budget - allocated) / uncapped_weight if uncapped_weight else scale
        ), scale
    target_tokens = F.least(F.col("weight") * scale, capacity).alias(f"goal_{axis}")
    return cells.join(levels.select(join_key, target_tokens), join_key)


def _rake(
    cells: DataFrame,
    n_axes: int,
    max_rate: float,
    tolerance: float,
    max_sweeps: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Scale ``weight`` to each axis's marginal targets in turn until the rates converge."""
    rate = F.least("weight", F.lit(max_rate))
    expected_tokens = rate * F.col("tokens")
    uncapped = F.sum(F.when(F.col("weight") < max_rate, expected_tokens))
    for _ in range(max_sweeps):
        cells = cells.withColumns({"before": rate, "miss": F.lit(0.0)})
        for axis in range(n_axes):
            join_key = f"level_{axis}"
            levels = cells.groupBy(join_key).agg(
                F.sum(expected_tokens).alias("reached"), uncapped.alias("free")
            )
            # Only cells below the rate cap can make up a shortfall.
            residual = F.col(f"goal_{axis}") - F.col("reached")
            adjustable_tokens = F.when(residual > 0, F.col("free")).otherwise(
                F.col("reached")
            )
            factor = 1 + F.zeroifnull(F.try_divide(residual, adjustable_tokens))
            updates = {
                "weight": F.least(F.col("weight") * factor, F.lit(_MAX_WEIGHT)),
                "miss": F.greatest(
                    "miss", F.abs(F.try_divide(residual, f"goal_{axis}"))
                ),
            }
            cells = cells.join(scratch.store_state(levels), join_key).withColumns(
                updates
            )
            cells = cells.drop("reached", "free")
        cells = scratch.store_state(cells)
        relative_change = F.try_divide(
            F.abs(rate - F.col("before")), F.greatest(rate, "before")
        )
        max_change, max_error = cells.agg(F.max(relative_change), F.max("miss")).first()
        if (max_error or 0.0) <= tolerance:
            return cells
        if (max_change or 0.0) <= tolerance / 100:
            break
    warnings.warn(
        f"the targets were not all met; one is missed by {max_error:.2%}", stacklevel=3
    )
    return cells


def calibrate_sampling_rates(
    docs: DataFrame,
    targets: Sequence[MixTarget],
    token_share: float,
    tokens: ColumnOrName | None = None,
    max_rate: float = 1.0,
    tolerance: float = 1e-3,
    max_sweeps: int = 30,
) -> DataFrame:
    """Return each cell's key ``cell``, ``levels``, ``tokens`` and sampling ``rate``.

    A sample at these rates is expected to contain ``token_share`` of all tokens and to meet every
    target within the relative ``tolerance``. Rates are capped at ``max_rate``; values above 1 allow
    oversampling. If the targets conflict or exceed a level's capacity, a warning is issued and the
    last target takes precedence. ``tokens`` defaults to the word count of ``text``. Null and
    negative counts are treated as 0, and cells with no tokens are omitted.
    """
    token_count = F.greatest(
        word_count("text") if tokens is None else as_column(tokens), F.lit(0)
    )
    with ScratchDir(docs.sparkSession, "raking") as scratch:
        cells = scratch.store_state(
            docs.select(_levels(targets).alias("levels"), token_count.alias("tokens"))
            .groupBy("levels")
            .agg(F.sum("tokens").alias("tokens"))
            .filter("tokens > 0")
        )
        budget = token_share * float(cells.agg(F.sum("tokens")).first()[0] or 0)
        max_level_rate = max_rate - _LEEWAY * (max_rate - token_share)
        for axis, target in enumerate(targets):
            cells = _with_marginal_target(
                cells, axis, target, budget, max_level_rate, scratch
            )
        cells = scratch.store_state(
            cells.withColumn("weight", F.lit(float(token_share)))
        )
        cells = _rake(cells, len(targets), max_rate, tolerance, max_sweeps, scratch)
        # Round to mask floating-point differences caused by summation order.
        rate = F.round(F.least("weight", F.lit(max_rate)), 10).alias("rate")
        rates = cells.select(
            _cell_key(F.col("levels")).alias("cell"), "levels", "tokens", rate
        )
        return kept(rates)


def sample_mix(
    docs: DataFrame,
    targets: Sequence[MixTarget],
    rates: DataFrame,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample rows at the ``rates`` from ``calibrate_sampling_rates`` for the same ``targets``.

    A row with rate 2.3 appears twice, and a third time with probability 0.3. Sampling uses a hash
    of ``seed``, ``doc_id`` and ``text``, any of which may be null, so it is deterministic and
    duplicate rows get the same outcome. Rows in cells with no rate are dropped. Columns are
    unchanged.
    """
    lookup = ScratchDir(docs.sparkSession, "rates").store_lookup(
        rates.select("cell", "rate")
    )
    draw = uniform(seed, "mix", "doc_id", "text")
    rows = wrap_rows(docs, cell=_cell_key(_levels(targets)), draw=draw).join(
        lookup, "cell"
    )
    n_copies = F.ceil(F.col("rate") - F.col("draw")).cast("int")
    return unwrap_rows(
        rows.select("row", F.explode(F.array_repeat(F.lit(0), n_copies)))
    )


def mix_to_targets(
    docs: DataFrame,
    targets: Sequence[MixTarget],
    token_share: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample documents without replacement to meet ``targets`` with ``token_share`` of the words."""
    return sample_mix(
        docs, targets, calibrate_sampling_rates(docs, targets, token_share), seed
    )
