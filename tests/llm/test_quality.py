"""Quality filter tests using synthetic low-quality text."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gustline.llm import quality
from gustline.llm.signals import Signals
from tests.llm import brute_force
from tests.llm.corpora import make_docs_df, make_text
from tests.support.comparison import assert_rows_equal

CLEAN_TEXT = make_text(0, 40)
LOW_QUALITY_TEXTS = {
    "too_short": "Three words only",
    "repeated_phrases": f"{CLEAN_TEXT} {make_text(0, 10)}",
    "repeated_lines": "\n".join(
        f"Menu\nHome\nLogin\n{make_text(n, 9)}" for n in range(6)
    ),
    "stutter": " ".join(f"{word} {word} {word}" for word in CLEAN_TEXT.split()),
    "symbols": CLEAN_TEXT.replace(" ", " | "),
    "shouting": CLEAN_TEXT.upper(),
    "few_letters": " ".join(str(1_000 + 7 * n) for n in range(30)),
    "short_words": " ".join("abcdefghijklmnop"),
    "long_words": " ".join(make_text(n, 5).replace(" ", "") for n in range(12)),
}


@settings(max_examples=200)
@given(st.lists(st.none() | st.text("ab é#\n\r ", max_size=80), min_size=1, max_size=5))
def test_signals_match_brute_force(texts):
    signals = Signals(pa.array(["skipped", *texts])[1:])
    signal_names = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assert list(zip(*(signals[name] for name in signal_names))) == [
        brute_force.quality_counts(text)[:5] for text in texts
    ]


def test_each_rule_rejects_its_target_text_regardless_of_order():
    texts = pa.array([CLEAN_TEXT, *LOW_QUALITY_TEXTS.values()])
    for rules in (quality.DEFAULT_RULES, quality.DEFAULT_RULES[::-1]):
        verdicts = quality.run_cascade(rules, (), texts)
        assert verdicts.field("rejected_by").to_pylist() == [None, *LOW_QUALITY_TEXTS]


@pytest.mark.parametrize("n_words", [8, 40])
def test_stutter_rule_rejects_text_with_every_word_doubled(n_words):
    doubled_text = " ".join(f"{word} {word}" for word in make_text(0, n_words).split())
    single_repeat_text = f"{make_text(1, n_words)} again again"
    verdicts = quality.run_cascade(
        quality.DEFAULT_RULES, (), pa.array([doubled_text, single_repeat_text])
    )
    assert verdicts.field("rejected_by").to_pylist() == ["stutter", None]


def test_cascade_skips_rows_rejected_by_earlier_rules():
    seen_word_counts = []

    def record_word_counts(signals):
        seen_word_counts.extend(signals["n_words"])
        return signals["n_words"] < 0

    rules = [
        quality.at_least("short", "n_words", 2),
        quality.Rule("watch", record_word_counts),
    ]
    quality.run_cascade(rules, (), pa.array(["a", "a b c", None, "a b"]))
    assert seen_word_counts == [3, 2]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [
        quality.Rule(name, None)
        for name in ("idle", "costly", "twin", "cheap", "also idle")
    ]
    failure_counts = {frozenset(): 30, frozenset({2, 3}): 20, frozenset({1}): 50}
    steps = quality.order_rules(rules, [1, 10, 2, 1, 1], failure_counts)
    assert [(step.rule.name, step.rejection_rate) for step in steps] == [
        ("cheap", 20 / 100),
        ("costly", 50 / 80),
        ("idle", 0),
        ("twin", 0),
        ("also idle", 0),
    ]


def test_plan_cascade_estimates_cost_and_selectivity_from_sample(spark):
    def slow_predicate(signals):
        sum(range(5_000_000))
        return signals["n_words"] < 10

    docs_df = make_docs_df(spark, enumerate([CLEAN_TEXT, "short"] * 300))
    rules = [
        quality.Rule("slow", slow_predicate),
        quality.at_least("quick", "n_words", 10),
    ]
    quick_step, slow_step = quality.plan_cascade(docs_df, rules, sample_size=200)
    assert (
        quick_step.rule.name == "quick"
        and quick_step.seconds_per_doc < slow_step.seconds_per_doc
    )
    assert quick_step.rejection_rate == pytest.approx(0.5, abs=0.15)
    assert_rows_equal(
        quality.drop_low_quality(docs_df, [quick_step]).groupBy("text").count(),
        [(CLEAN_TEXT, 300)],
    )


def test_rejects_unknown_signal(spark):
    with pytest.raises(ValueError, match="n_verbs"):
        quality.evaluate_quality(make_docs_df(spark, []), [], report=["n_verbs"])
