"""Rule-based quality filtering, backed by a ledger so that policies can change without rescanning the text.

Every rule is evaluated once. The *ledger* stores each document's metrics and one failure bit per rule. A *policy* is a
versioned selection of rules, applied as a pair of bitmasks. The impact of each rule, and of a new policy version, is
derived from the document count per failure bitmask.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import combinations
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitgraph.llm.text_measures import MEASURES, measure_text
from transitgraph.sources.folders import Location

# Rule name -> SQL predicate over the metrics, true when the rule fails. Most follow Rae et al. (2021), appendix A.
RULES = {
    "too_short": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "mostly_repeated_lines": "100 * n_dup_lines > 60 * n_lines",
    "stuttering": "100 * n_doubled_words > 30 * n_words",
    "symbols": "100 * n_symbols > 30 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "garbled": "100 * n_garbled > word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "few_letters": "100 * n_letter_words < 80 * n_words",
    "digits": "100 * n_digits > 30 * word_chars",
    "exclamations": "100 * n_exclamations > 20 * n_words",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "ellipsis_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}

_MAX_RULES = 63
_ENTRIES, _CATALOGUE = "entries", "rules.json"


@dataclass(frozen=True)
class Policy:
    """A document is kept if it fails no ``required`` rule and at most ``tolerance`` of the ``advisory`` ones."""

    version: str
    required: tuple[str, ...]
    advisory: tuple[str, ...] = ()
    tolerance: int = 0

    @property
    def rules(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys((*self.required, *self.advisory)))


BASE = Policy("base-1", ("too_short", "repeated_phrases"))
STANDARD = Policy(
    "standard-1",
    (
        *BASE.required,
        "mostly_repeated_lines",
        "stuttering",
        "symbols",
        "shouting",
        "garbled",
    ),
    (
        "repeated_lines",
        "word_length",
        "few_letters",
        "digits",
        "exclamations",
        "bullet_lines",
        "ellipsis_lines",
    ),
    tolerance=1,
)
STRICT = Policy("strict-1", STANDARD.rules)


class PolicyStore:
    """A directory of published policies. Versions are immutable, so a stored verdict can always be reproduced.

    Each policy is stored with the SQL of its rules, and applies only to ledgers that define those rules identically.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Location(spark, path)

    def publish(self, policy: Policy, ledger: Ledger) -> None:
        """Publish a policy with the ledger's rule definitions. Idempotent; redefining a version raises an error."""
        ledger.mask(policy.rules)
        record = json.dumps(
            asdict(policy)
            | {"sql": {name: ledger.rules[name] for name in policy.rules}},
            indent=1,
        )
        published = self._file(policy.version).read_text()
        if published is None:
            self._file(policy.version).publish_text(record)
        elif published != record:
            raise ValueError(
                f"the policy {policy.version} is published with other content"
            )

    def load(self, version: str, ledger: Ledger) -> Policy:
        """Load a published policy and validate it against the ledger's rules. Bit positions may differ."""
        published = self._file(version).read_text()
        if published is None:
            raise FileNotFoundError(
                f"no policy {version} is published in {self._folder.path}"
            )
        record = json.loads(published)
        if mismatched := sorted(
            name for name, sql in record["sql"].items() if ledger.rules.get(name) != sql
        ):
            raise ValueError(
                f"the ledger lacks or redefines the rules {', '.join(mismatched)} of {version}"
            )
        return Policy(
            version,
            tuple(record["required"]),
            tuple(record["advisory"]),
            record["tolerance"],
        )

    def _file(self, version: str) -> Location:
        return self._folder / f"{quote(version, safe='')}.json"


@dataclass(frozen=True)
class Ledger:
    """Per-document ``MEASURES`` and a ``failures`` bitmask, where bit ``i`` maps to the ``i``-th entry of ``rules``."""

    entries: DataFrame
    rules: Mapping[str, str]

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        rules: Mapping[str, str] = RULES,
        keep: Sequence[str] = (),
    ) -> Ledger:
        """Build a ledger by computing metrics for ``text`` and evaluating the rules, without a shuffle.

        Each input row yields one entry, including duplicates and rows with a null id; empty input yields none. Entries
        retain ``doc_id`` and the ``keep`` columns, except those that collide with an output column. Null text is
        treated as empty. Text is never truncated, and memory use is proportional to its length. A value exactly at a
        rule's threshold passes.
        """
        passthrough_cols = (
            documents.select("doc_id", *keep).drop(*MEASURES, "failures").columns
        )
        # The inline generator prevents a downstream filter from recomputing the metrics.
        metrics = documents.select(
            *passthrough_cols, F.inline(F.array(measure_text("text")))
        )
        return cls(
            metrics.withColumn("failures", F.lit(0).cast("long")), {}
        ).with_rules(rules)

    def with_rules(self, rules: Mapping[str, str]) -> Ledger:
        """Evaluate new rules on the existing metrics and assign them the next free bits. A null result passes.

        Rules cannot be redefined, which keeps policy versions stable. Use a new rule name for a new threshold.
        """
        if duplicates := sorted(set(rules) & set(self.rules)):
            raise ValueError(
                f"the ledger already has the rules {', '.join(duplicates)}"
            )
        if len(self.rules) + len(rules) > _MAX_RULES:
            raise ValueError(f"a ledger holds at most {_MAX_RULES} rules")
        bit_exprs = [
            f"if({sql}, {1 << bit}L, 0L)"
            for bit, sql in enumerate(rules.values(), len(self.rules))
        ]
        entries = self.entries.withColumn(
            "failures", F.expr(" | ".join(["failures", *bit_exprs]))
        )
        return Ledger(entries, {**self.rules, **rules})

    def union(self, other: Ledger) -> Ledger:
        """Union the entries and rules of two ledgers, such as those of two crawls, without rescanning the text.

        This ledger's bit positions are preserved and the other's are remapped. A rule missing from either ledger is
        evaluated on that ledger's metrics. Missing passthrough columns are null, and ids are not deduplicated.
        """
        if conflicts := sorted(
            name
            for name, sql in other.rules.items()
            if self.rules.get(name, sql) != sql
        ):
            raise ValueError(
                f"the ledgers define the rules {', '.join(conflicts)} differently"
            )
        left, right = (
            target.with_rules(
                {
                    name: sql
                    for name, sql in source.rules.items()
                    if name not in target.rules
                }
            )
            for target, source in ((self, other), (other, self))
        )
        bit_exprs = [
            f"bit_get(failures, {bit}) * {left.mask([name])}L"
            for bit, name in enumerate(right.rules)
        ]
        remapped = right.entries.withColumn(
            "failures", F.expr(" | ".join(["0L", *bit_exprs]))
        )
        return Ledger(
            left.entries.unionByName(remapped, allowMissingColumns=True), left.rules
        )

    def write(self, path: str) -> Ledger:
        """Write the ledger to a new directory and read it back. The rules file is written last as a commit marker."""
        folder = Location(self.entries.sparkSession, path)
        self.entries.write.parquet((folder / _ENTRIES).path)
        (folder / _CATALOGUE).publish_text(
            json.dumps(list(self.rules.items()), indent=1)
        )
        return Ledger.read(folder.spark, path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Ledger:
        """Read a stored ledger along with the rules it was written with."""
        folder = Location(spark, path)
        rules_json = (folder / _CATALOGUE).read_text()
        if rules_json is None:
            raise FileNotFoundError(f"{path} holds no complete ledger")
        return cls(
            spark.read.parquet((folder / _ENTRIES).path), dict(json.loads(rules_json))
        )

    def mask(self, rules: Sequence[str]) -> int:
        """Return the bitmask for the named rules."""
        if unknown := sorted(set(rules) - set(self.rules)):
            raise ValueError(f"the ledger lacks the rules {', '.join(unknown)}")
        return sum(1 << bit for bit, name in enumerate(self.rules) if name in rules)

    def verdicts(self, policy: Policy = STANDARD) -> DataFrame:
        """Return the entries with the ``policy`` version, its ``kept`` flag, and all ``failed_rules``."""
        failures = F.col("failures")
        failed = F.array_compact(
            F.array(
                *[
                    F.when(self._failing(failures, [name]) != 0, name)
                    for name in self.rules
                ]
            )
        )
        verdict_cols = {
            "kept": self._keeps(policy, failures),
            "policy": F.lit(policy.version),
            "failed_rules": failed,
        }
        return self.entries.withColumns(verdict_cols)

    def patterns(self, *by: str) -> DataFrame:
        """Count ``documents`` and ``words`` per ``failures`` bitmask, using map-side partial aggregation."""
        totals = F.count("*").alias("documents"), F.sum("n_words").alias("words")
        return self.entries.groupBy(*by, "failures").agg(*totals)

    def ablations(self, policy: Policy = STANDARD, by: Sequence[str] = ()) -> DataFrame:
        """Compute the effect of disabling each ``rule`` of a policy, optionally grouped ``by`` passthrough columns.

        ``failing`` counts documents that fail the rule; ``rescued`` and ``rescued_words`` count what disabling it would
        recover. ``implies`` is the bitmask of other rules that every failing document also fails, or null if no
        document fails. A rule that implies a required rule is redundant.
        """
        failures, bit = F.col("failures"), F.col("bit")
        rule_bits = F.create_map(
            *[col for name in policy.rules for col in (F.lit(name), self._bits([name]))]
        )
        patterns = self.patterns(*by).select(
            "*", F.explode(rule_bits.cast("map<string, long>")).alias("rule", "bit")
        )
        fails_rule = failures.bitwiseAND(bit) != 0
        other_failures = failures.bitwiseAND(F.bitwise_not(bit))
        is_recovered = self._keeps(policy, other_failures) & ~self._keeps(
            policy, failures
        )
        return patterns.groupBy(*by, "rule").agg(
            _sum_where("documents", fails_rule).alias("failing"),
            _sum_where("documents", is_recovered).alias("rescued"),
            _sum_where("words", is_recovered).alias("rescued_words"),
            F.bit_and(F.when(fails_rule, other_failures)).alias("implies"),
        )

    def pair_ablations(
        self, policy: Policy = STANDARD, by: Sequence[str] = ()
    ) -> DataFrame:
        """Compute the effect of disabling rules in pairs. Rules that overlap can each show no effect in ``ablations``.

        Returns one row per ``rule1`` and later ``rule2`` with a nonzero ``failing_both`` count. ``rescued`` and
        ``rescued_words`` count what would be recovered by disabling both rules, but not either one alone.
        """
        failures = F.col("failures")
        bit1 = F.col("bit1")
        bit2 = F.col("bit2")
        pairs = [
            F.struct(
                F.lit(rule1), F.lit(rule2), self._bits([rule1]), self._bits([rule2])
            )
            for rule1, rule2 in combinations(policy.rules, 2)
        ]
        pairs = F.array(*pairs).cast(
            "array<struct<rule1: string, rule2: string, bit1: long, bit2: long>>"
        )
        pair_mask = bit1.bitwiseOR(bit2)
        patterns = (
            self.patterns(*by)
            .select("*", F.inline(pairs))
            .filter(failures.bitwiseAND(pair_mask) == pair_mask)
        )
        passes_without = [
            self._keeps(policy, failures.bitwiseXOR(mask))
            for mask in (pair_mask, bit1, bit2)
        ]
        is_recovered = passes_without[0] & ~passes_without[1] & ~passes_without[2]
        return patterns.groupBy(*by, "rule1", "rule2").agg(
            F.sum("documents").alias("failing_both"),
            _sum_where("documents", is_recovered).alias("rescued"),
            _sum_where("words", is_recovered).alias("rescued_words"),
        )

    def changes(self, old: Policy, new: Policy, by: Sequence[str] = ()) -> DataFrame:
        """Count ``documents`` and ``words`` per old/new verdict pair. ``in_any`` is the OR of their failure masks."""
        failures = F.col("failures")
        verdicts = self._keeps(old, failures).alias("kept_before"), self._keeps(
            new, failures
        ).alias("kept_after")
        totals = [F.sum(name).alias(name) for name in ("documents", "words")]
        return (
            self.patterns(*by)
            .groupBy(*by, *verdicts)
            .agg(*totals, F.bit_or(failures).alias("in_any"))
        )

    def _bits(self, rules: Sequence[str]) -> Column:
        return F.lit(self.mask(rules)).cast("long")

    def _failing(self, failures: Column, rules: Sequence[str]) -> Column:
        return failures.bitwiseAND(self._bits(rules))

    def _keeps(self, policy: Policy, failures: Column) -> Column:
        within_tolerance = (
            F.bit_count(self._failing(failures, policy.advisory)) <= policy.tolerance
        )
        return (self._failing(failures, policy.required) == 0) & within_tolerance


def _sum_where(column: str, condition: Column) -> Column:
    return F.sum(F.when(condition, F.col(column)).otherwise(0))
