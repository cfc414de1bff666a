"""Quality filtering with a short-circuit cascade of rules, ordered by rejection rate per unit cost.

Sampling only determines the rule order. Each document is evaluated until a rule rejects it, so the
set of retained documents is independent of both the sample and the timings.
"""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.arrays import make_struct_array
from gustline.llm.documents import iter_slice_bounds, sliced_udf, with_struct_fields
from gustline.llm.signals import SIGNALS, Signals

_MIN_SECONDS = 1e-9


class Rule(NamedTuple):
    """A named quality rule. `rejects` maps a batch's signals to a mask of failing texts."""

    name: str
    rejects: Callable[[Signals], np.ndarray]


class CascadeStep(NamedTuple):
    """A rule in a cascade, with the estimated cost and rejection rate used to rank it."""

    rule: Rule
    seconds_per_doc: float
    rejection_rate: float


def at_least(name: str, signal: str, minimum: int) -> Rule:
    """Build a rule that rejects texts whose `signal` is below `minimum`."""
    return Rule(name, lambda signals: signals[signal] < minimum)


def ratio_at_most(name: str, numerator: str, denominator: str, percent: int) -> Rule:
    """Build a rule that rejects texts whose `numerator` exceeds `percent`% of `denominator`."""
    return Rule(
        name, lambda signals: 100 * signals[numerator] > percent * signals[denominator]
    )


def ratio_at_least(name: str, numerator: str, denominator: str, percent: int) -> Rule:
    """Build a rule that rejects texts whose `numerator` is below `percent`% of `denominator`."""
    return Rule(
        name, lambda signals: 100 * signals[numerator] < percent * signals[denominator]
    )


MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

DEFAULT_RULES = (
    at_least("too_short", "n_words", MIN_WORDS),
    ratio_at_most(
        "repeated_phrases", "n_repeat_words", "n_words", MAX_REPEATED_PERCENT
    ),
    ratio_at_most("repeated_lines", "n_dup_lines", "n_lines", 50),
    ratio_at_most("stutter", "n_echoes", "n_words", 30),
    ratio_at_most("symbols", "n_symbols", "n_words", 25),
    ratio_at_most("shouting", "n_capitals", "n_letters", 60),
    ratio_at_least("few_letters", "n_letters", "word_chars", 50),
    ratio_at_least("short_words", "word_chars", "n_words", 200),
    ratio_at_most("long_words", "word_chars", "n_words", 2_000),
)


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_size: int = 5_000
) -> list[CascadeStep]:
    """Profile each rule independently on about `sample_size` documents, then order the rules.

    Rules are timed on the executors. The driver collects one row per distinct set of failed rules.
    """
    if not rules:
        return []
    texts = docs.select("text")
    sample_df = texts.sample(min(1.0, sample_size / max(texts.count(), 1)), seed=0)
    profile_df = sample_df.mapInArrow(
        partial(_profile_rules, rules), "failed array<int>, costs array<double>"
    )
    costs = F.array(*(F.sum(F.col("costs")[index]) for index in range(len(rules))))
    stats = (
        profile_df.groupBy("failed")
        .agg(F.count("*").alias("n"), costs.alias("costs"))
        .collect()
    )
    n_docs = max(sum(row.n for row in stats), 1)
    avg_costs = [
        sum(row.costs[index] for row in stats) / n_docs for index in range(len(rules))
    ]
    return order_rules(
        rules, avg_costs, {frozenset(row.failed): row.n for row in stats}
    )


def order_rules(
    rules: Sequence[Rule],
    costs: Sequence[float],
    failure_counts: Mapping[frozenset[int], int],
) -> list[CascadeStep]:
    """Order rules greedily by rejections per second on the remaining documents.

    `costs` is in seconds per document. `failure_counts` maps each set of failed rule indices to its
    document count. Documents rejected by an earlier rule are excluded. Ties preserve input order.
    """
    steps, pending = [], list(range(len(rules)))
    while pending:
        n_remaining = max(sum(failure_counts.values()), 1)
        rates = {
            index: sum(n for failed, n in failure_counts.items() if index in failed)
            / n_remaining
            for index in pending
        }
        scores = {
            index: rate / max(costs[index], _MIN_SECONDS)
            for index, rate in rates.items()
        }
        best = max(scores, key=scores.get)
        steps.append(CascadeStep(rules[best], costs[best], rates[best]))
        pending.remove(best)
        failure_counts = {
            failed: n for failed, n in failure_counts.items() if best not in failed
        }
    return steps


def evaluate_quality(
    docs: DataFrame,
    cascade: Sequence[CascadeStep] | None = None,
    report: Sequence[str] = (),
) -> DataFrame:
    """Add `kept`, `rejected_by` (the first failed rule, or null) and the signals in `report`.

    Reported signals are computed for all rows; others only for rows that reach a rule that needs
    them. By default, the cascade is planned from `DEFAULT_RULES` on `docs`. Each row is evaluated
    on its text alone. Null or empty text has all-zero signals, so it is rejected as `too_short`.
    """
    return with_struct_fields(
        docs,
        _evaluate_cascade(plan_cascade(docs) if cascade is None else cascade, report),
    )


def drop_low_quality(
    docs: DataFrame, cascade: Sequence[CascadeStep] | None = None
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving the input schema."""
    return docs.filter(
        _evaluate_cascade(plan_cascade(docs) if cascade is None else cascade, ())[
            "kept"
        ]
    )


def _evaluate_cascade(cascade: Sequence[CascadeStep], report: Sequence[str]) -> Column:
    if unknown := sorted(set(report) - set(SIGNALS)):
        raise ValueError(f"There are no signals named {unknown}.")
    schema = ", ".join(
        ["kept boolean", "rejected_by string", *(f"{n} bigint" for n in report)]
    )
    rules = [step.rule for step in cascade]
    return sliced_udf(partial(run_cascade, rules, report), schema)("text")


def run_cascade(
    rules: Sequence[Rule], report: Sequence[str], texts: pa.Array
) -> pa.StructArray:
    """Apply the rules to a batch in order, skipping texts that have already been rejected."""
    signals = Signals(texts)
    reported_signals = {name: signals[name] for name in report}
    rejected_by = np.full(len(texts), None)
    remaining_rows = np.arange(len(texts))
    for rule in rules:
        if not len(remaining_rows):
            break
        failed = rule.rejects(signals)
        rejected_by[remaining_rows[failed]] = rule.name
        remaining_rows, signals = remaining_rows[~failed], signals.only(~failed)
    reasons = pa.array(rejected_by, pa.string())
    return make_struct_array(
        kept=reasons.is_null(), rejected_by=reasons, **reported_signals
    )


def _profile_rules(
    rules: Sequence[Rule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's failed rule indices and amortized CPU time per rule."""
    for batch in batches:
        for start, end in iter_slice_bounds(batch["text"]):
            texts = batch["text"][start:end]
            rejection_masks, costs = [], []
            for rule in rules:
                start_time = time.thread_time()
                rejection_masks.append(rule.rejects(Signals(texts)))
                costs.append((time.thread_time() - start_time) / len(texts))
            failed = [
                np.flatnonzero(row).tolist() for row in np.transpose(rejection_masks)
            ]
            columns = [
                pa.array(failed, pa.list_(pa.int32())),
                pa.array([costs] * len(texts)),
            ]
            yield pa.record_batch(columns, ["failed", "costs"])
