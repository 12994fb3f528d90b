"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989), in pure Spark SQL.

Each source is a queue of randomly ordered documents. A document's virtual finish time is its source's cumulative word
count, including that document, divided by the source's target. Sorting by finish time interleaves the sources so that
every prefix of the mix has the target proportions, and the mix is truncated at the word budget. Only word counts and
other metadata pass through the sort, never the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from quotemill.functions.sql import literal, aliased_columns, with_columns
from quotemill.llm.frames import (
    wrap_with_row_id,
    lookup_join,
    salted_lookup_join,
    with_running_total,
)
from quotemill.operators.ordering import with_global_row_number
from quotemill.session import Materializer, materialize, working_tables

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Null-safe join key for the source, so that documents with a null source get their own queue.
SOURCE_QUEUE_KEY = "coalesce('=' || source, '')"


def _with_targets(df: DataFrame, targets: DataFrame) -> DataFrame:
    return salted_lookup_join(df, targets, ["queue"], "documents")


@dataclass(frozen=True)
class MixPlan:
    """A planned mix, exposed as per-document statistics, a sampling order, or the sampled documents."""

    _docs: DataFrame
    _sizes: DataFrame
    _targets: DataFrame
    _schedule: DataFrame

    def _copies(self) -> DataFrame:
        return self._schedule.groupBy("row").agg(
            *aliased_columns(copies="int(count(*))")
        )

    def ledger(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and ``target``, and the words and ``copies`` sampled."""
        doc_stats = _with_targets(self._sizes, self._targets).join(
            self._copies(), "row", "left"
        )
        copies_expr = "coalesce(copies, 0)"
        return doc_stats.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            f"size * {copies_expr} AS taken",
            f"{copies_expr} AS copies",
            "source",
        )

    def order(self) -> DataFrame:
        """Return each sample's ``doc_id``, zero-based ``epoch``, ``size`` and ``position`` (word offset in the mix)."""
        return self._schedule.select("doc_id", "epoch", "size", "position")

    def documents(self) -> DataFrame:
        """Return the input rows, each repeated as many times as it was sampled."""
        sampled = lookup_join(self._docs, self._copies(), "row")
        return sampled.selectExpr("doc", "explode(sequence(1, copies))").select("doc.*")


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign the weights in ``weight_cycle`` round-robin to the sources, ordered by name with nulls last."""
    sources, _ = with_global_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight_literals = ", ".join(literal(float(weight)) for weight in weight_cycle)
    return sources.selectExpr(
        "source",
        f"array({weight_literals})[int((place - 1) % {len(weight_cycle)})] AS weight",
    )


def _solve_words_per_weight(sources: DataFrame, budget: int) -> float:
    """Compute the words per unit of weight, redistributing the excess from sources capped at their ``ceiling``.

    The value increases monotonically, and each iteration collects a single row regardless of the number of sources.
    """
    words_per_weight = 0.0
    while True:
        is_capped = f"ceiling <= weight * {literal(words_per_weight)}"
        remaining_budget, uncapped_weight = sources.selectExpr(
            f"{budget}L - sum(IF({is_capped}, ceiling, 0))",
            f"sum(CAST(IF({is_capped}, 0, weight) AS DECIMAL(38, 18)))",
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / float(uncapped_weight) <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = remaining_budget / float(uncapped_weight)


def _schedule_documents(
    doc_sizes: DataFrame,
    targets: DataFrame,
    max_epochs: int,
    seed: int,
    store: Materializer,
) -> DataFrame:
    """Compute the virtual ``finish`` time of each document copy that starts before its source's target is reached."""
    with_sort_key = doc_sizes.filter("size > 0").selectExpr(
        "row", "doc_id", "queue", "size", f"xxhash64({seed}L, row) AS draw"
    )
    queued = with_running_total(
        with_sort_key, ["queue"], ["draw", "row"], "size", "in_epoch", store
    )
    epoch_copies = _with_targets(queued, targets).selectExpr(
        "*", f"explode(sequence(0, {max_epochs - 1})) AS epoch"
    )
    scheduled = with_columns(
        epoch_copies, sent="epoch * source_size + in_epoch"
    ).filter("sent - size < target")
    return scheduled.selectExpr(
        "row", "doc_id", "epoch", "size", "sent / target AS finish"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` words (default: the word count of ``docs``), allocated to each ``source`` by ``weight``.

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed to the other
    sources by weight. Documents are never split. The mix never exceeds the budget, and each source ends within one
    document of its target. The result is deterministic for the same rows and seed, regardless of partitioning.

    Null is treated as a regular source. Sources with a missing, null or non-positive weight are excluded, and multiple
    weights for one source are summed. Null, empty or blank text has size 0 and is never sampled; nor is text longer
    than the budget. Duplicate rows and rows with a null id count as separate documents. Ties in finish time are broken
    by id. Other columns appear only in `MixPlan.documents`. Empty input produces empty output.
    """
    if max_epochs < 1:
        raise ValueError("max_epochs must be at least 1")
    df = wrap_with_row_id(docs)
    size_expr = (
        f"bigint(coalesce(regexp_count(doc.text, {literal(WORD_PATTERN)}), 0)) AS size"
    )
    doc_sizes = materialize(
        with_columns(
            df.selectExpr("row", "doc.doc_id", "doc.source", size_expr),
            queue=SOURCE_QUEUE_KEY,
        )
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(*aliased_columns(queue=SOURCE_QUEUE_KEY))
        .sum("weight")
    )
    source_aggs = aliased_columns(
        documents="count(*)",
        source_size="sum(size)",
        ceiling=f"{max_epochs} * sum(size)",
    )
    source_totals = doc_sizes.groupBy("queue").agg(*source_aggs)
    with working_tables(docs.sparkSession) as store:
        sources = store(
            source_totals.join(
                source_weights.toDF("queue", "weight"), "queue", "left"
            ).fillna({"weight": 0})
        )
        if budget is None:
            budget = sources.selectExpr("coalesce(sum(source_size), 0)").first()[0]
        target_expr = f"least(double(ceiling), weight * {literal(_solve_words_per_weight(sources, budget))})"
        targets = materialize(
            sources.selectExpr(
                "queue", "documents", "source_size", f"{target_expr} AS target"
            )
        )
        candidates = store(
            _schedule_documents(doc_sizes, targets, max_epochs, seed, store)
        )
        interleaved = with_running_total(
            candidates, [], ["finish", "row", "epoch"], "size", "spent", store
        )
        within_budget = interleaved.filter(f"spent <= {budget}L")
        schedule = materialize(
            within_budget.selectExpr(
                "row", "doc_id", "epoch", "size", "spent - size AS position"
            )
        )
    return MixPlan(df, doc_sizes, targets, schedule)
