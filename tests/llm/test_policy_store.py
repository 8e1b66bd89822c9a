"""Tests that published policies round-trip through the policy store and are immutable."""

from __future__ import annotations

from dataclasses import replace

import pytest

from transitgraph.llm.rule_ledger import RULES, STANDARD, Ledger, Policy, PolicyStore


@pytest.fixture
def ledger(spark):
    return Ledger(spark.range(0), RULES)


def test_policy_round_trips_when_rule_bit_positions_change(spark, ledger, tmp_path):
    policy = replace(STANDARD, version="../web: 2")
    for _ in range(2):
        PolicyStore(spark, str(tmp_path)).publish(policy, ledger)
    reordered = replace(
        ledger, rules={"further": "false", **dict(reversed(RULES.items()))}
    )
    assert PolicyStore(spark, str(tmp_path)).load(policy.version, reordered) == policy
    assert len(list(tmp_path.glob("*.json"))) == 1


def test_rejects_conflicting_versions_and_changed_or_unknown_rules(
    spark, ledger, tmp_path
):
    store = PolicyStore(spark, str(tmp_path))
    store.publish(STANDARD, ledger)
    with pytest.raises(ValueError, match="other content"):
        store.publish(replace(STANDARD, tolerance=2), ledger)
    with pytest.raises(ValueError, match="too_short"):
        store.load(
            STANDARD.version,
            replace(ledger, rules=RULES | {"too_short": "n_words < 50"}),
        )
    with pytest.raises(ValueError, match="unheard_of"):
        store.publish(Policy("other-1", ("unheard_of",)), ledger)
    with pytest.raises(FileNotFoundError):
        store.load("other-1", ledger)
