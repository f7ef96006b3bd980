"""Quality rules as a ledger: measure each text once, and decide as often as policies change.

The ledger holds each document's measurements and one failure bit per rule, but no text. A policy is
a mask of such bits, so applying one, or asking what a rule contributes, never reads the corpus
again. Only built-in functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.corpus import doc_id, text_or_empty
from gustline.llm.quality.measures import compute_text_metrics


@dataclass(frozen=True)
class Rule:
    """A rule that fails a document if ``fails_if``, a SQL condition on its measurements, is true.

    Stored ledgers depend on ``bit``, so a rule whose meaning changes must take a new one.
    """

    bit: int
    name: str
    fails_if: str


RULES = (
    Rule(0, "too_short", "n_words < 10"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(3, "repeated_lines", "100 * dup_line_chars > 20 * line_chars"),
    Rule(4, "stuttering", "100 * n_stutter_words > 25 * n_words"),
    Rule(5, "shouting", "100 * n_capital_runs > 50 * n_words"),
    Rule(6, "few_letters", "100 * n_letterless_words > 60 * n_words"),
    Rule(7, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words"),
    Rule(8, "broken_encoding", "100 * n_broken_chars > 2 * word_chars"),
    Rule(9, "bullet_list", "n_lines > 2 AND 100 * n_bullet_lines > 90 * n_lines"),
    Rule(10, "teasers", "n_lines > 2 AND 100 * n_ellipsis_lines > 30 * n_lines"),
    Rule(11, "brief", "n_words < 50"),
    Rule(12, "many_equal_lines", "100 * n_dup_lines > 30 * n_lines"),
)


@dataclass(frozen=True)
class Policy:
    """A numbered decision on which rules reject a document."""

    version: int
    rules: Sequence[Rule]

    @property
    def mask(self) -> int:
        """The bits of its rules."""
        return _build_rule_mask(self.rules)

    def rejects(self) -> Column:
        """Whether a ledger row fails the policy. A row that lacks one of its rules is an error."""
        complete = F.col("evaluated_rules").bitwiseAND(self.mask) == self.mask
        problem = F.lit(
            f"The ledger lacks a rule of policy {self.version}; evaluate it again"
        )
        rejected = F.col("failed_rules").bitwiseAND(self.mask) != 0
        return F.when(complete, rejected).otherwise(F.raise_error(problem))


BASE_POLICY = Policy(1, RULES[:2])
STANDARD_POLICY = Policy(2, RULES[:11])
STRICT_POLICY = Policy(3, RULES[:13])


def build_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """For each row, its ``doc_id``, its measurements and the bits of ``evaluate_rules``.

    Texts of any length are measured whole, without a shuffle. A null text is empty, and so too
    short. Repeated rows and rows without an id are measured like any other, an empty corpus gives
    no rows, and other columns are ignored.
    """
    return evaluate_rules(docs.select(doc_id(), _metrics_generator()), rules)


def write_ledger(
    docs: DataFrame, folder: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Write ``build_ledger`` to a new Parquet folder, and return it as read from there."""
    build_ledger(docs, rules).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def evaluate_rules(ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Set the masks ``failed_rules`` and ``evaluated_rules`` from the measurements.

    This also brings a stored ledger up to date with new rules. A condition that is null passes.
    """
    evaluated = F.lit(_build_rule_mask(rules)).cast("bigint")
    bits = (F.when(F.expr(rule.fails_if), 1 << rule.bit).otherwise(0) for rule in rules)
    failed = reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits, F.lit(0).cast("bigint")
    )
    return ledger.withColumns({"failed_rules": failed, "evaluated_rules": evaluated})


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add a policy's verdict ``kept`` and its ``policy_version``, replacing any earlier ones."""
    return ledger.withColumns(
        {"kept": ~policy.rejects(), "policy_version": F.lit(policy.version)}
    )


def drop_rejected(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """The rows that a policy keeps, with all their columns. Odd rows are as in ``build_ledger``."""
    ledger = evaluate_rules(
        docs.select(F.struct("*").alias("row"), _metrics_generator()), policy.rules
    )
    return apply_policy(ledger, policy).filter("kept").select("row.*")


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = STANDARD_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """What each ``rule`` does, and what would change if it left the policy or joined it.

    The ledger is first reduced to one row per distinct mask. An empty one gives zeros.

    Returns:
        ``in_policy``; ``failing`` documents; ``changed_documents`` and their ``changed_words``,
        whose verdict would flip; and the masks ``always_with`` and ``ever_with`` of the rules that
        all, or any, of the failing documents fail.
    """
    masks = ledger.groupBy("failed_rules", policy.rejects().alias("rejected")).agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    failed = F.col("failed_rules")

    def total(condition: Column, name: str) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col(name))))

    def ablation(rule: Rule) -> Column:
        bit = 1 << rule.bit
        fails = failed.bitwiseAND(bit) != 0
        flips = (failed.bitwiseAND(policy.mask ^ bit) != 0) != F.col("rejected")
        return F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(bool(policy.mask & bit)).alias("in_policy"),
            total(fails, "documents").alias("failing"),
            total(flips, "documents").alias("changed_documents"),
            total(flips, "words").alias("changed_words"),
            F.zeroifnull(F.bit_and(F.when(fails, failed))).alias("always_with"),
            F.zeroifnull(F.bit_or(F.when(fails, failed))).alias("ever_with"),
        )

    return masks.agg(F.array(*map(ablation, rules)).alias("rules")).select(
        F.inline("rules")
    )


def _metrics_generator() -> Column:
    """A generator, because Catalyst would copy a plain expression into each rule that reads it."""
    return F.inline(F.array(compute_text_metrics(text_or_empty())))


def _build_rule_mask(rules: Sequence[Rule]) -> int:
    bits = {rule.bit for rule in rules}
    if len(bits) < len(rules) or not bits <= set(range(63)):
        raise ValueError("Each rule needs a bit of its own, from 0 to 62")
    return sum(1 << bit for bit in bits)
