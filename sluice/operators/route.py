"""What happens to a message once the gate has labelled it.

Every reason maps to one disposition:

* ``dead_letter`` - the text goes, unchanged, to the dead-letter output;
* ``drop`` - the message is discarded and reaches neither output;
* ``fail`` - the job stops with an error naming the message.

Accepted messages (NULL reason) always go to the table.  The default rule set
dead-letters every reason, so every message lands in exactly one output.
Dispositions are configuration: they can be passed as a dict or read from a
rules table with columns ``rule_set, reason, disposition``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.validate import REASONS

DEAD_LETTER = "dead_letter"
DROP = "drop"
FAIL = "fail"
ACCEPT = "accept"
DISPOSITIONS = (DEAD_LETTER, DROP, FAIL)

DEFAULT_RULES = {reason: DEAD_LETTER for reason in REASONS}


def rules_from_table(rules: DataFrame, rule_set: str) -> dict[str, str]:
    """The reason-to-disposition map of ``rule_set`` in a rules table."""
    rows = (
        rules.where(F.col("rule_set") == F.lit(rule_set))
        .select("reason", "disposition")
        .distinct()
        .collect()
    )
    if not rows:
        raise ValueError(f"no rules for rule set {rule_set!r}")
    out: dict[str, str] = {}
    for r in rows:
        if r["reason"] in out and out[r["reason"]] != r["disposition"]:
            raise ValueError(f"rule set {rule_set!r} gives {r['reason']!r} two dispositions")
        out[r["reason"]] = r["disposition"]
    return check_rules(out)


def check_rules(rules: Mapping[str, str]) -> dict[str, str]:
    """Complete ``rules`` with the default and refuse unknown names."""
    unknown = sorted(set(rules) - set(REASONS))
    if unknown:
        raise ValueError(f"unknown reasons {unknown}; known: {REASONS}")
    bad = sorted({d for d in rules.values() if d not in DISPOSITIONS})
    if bad:
        raise ValueError(f"unknown dispositions {bad}; known: {DISPOSITIONS}")
    return {**DEFAULT_RULES, **rules}


def disposition(reason: Column, rules: Mapping[str, str]) -> Column:
    """``accept`` for a NULL reason, else the disposition the rules give it."""
    rules = check_rules(rules)
    expr = F.when(reason.isNull(), F.lit(ACCEPT))
    for r in REASONS:
        expr = expr.when(reason == F.lit(r), F.lit(rules[r]))
    return expr.otherwise(F.lit(DEAD_LETTER))


def enforce(
    labelled: DataFrame,
    rules: Mapping[str, str],
    reason_col: str = "reason",
    describe: Column | None = None,
) -> DataFrame:
    """Apply ``drop`` and ``fail`` rules to a labelled frame.

    Dropped rows are filtered out.  A row whose reason is set to ``fail``
    raises an error while the filter is evaluated, so the failure cannot be
    pruned away by the optimizer the way an unused check column would be.
    ``describe`` is the text put in the error message (the message id, say).
    """
    rules = check_rules(rules)
    reason = F.col(reason_col)
    drops = [r for r, d in rules.items() if d == DROP]
    fails = [r for r, d in rules.items() if d == FAIL]
    if not drops and not fails:
        return labelled
    keep = F.lit(True)
    if fails:
        what = describe if describe is not None else F.lit("a message")
        error = F.raise_error(
            F.concat(F.lit("rejected under a fail rule ("), reason, F.lit("): "), what.cast("string"))
        )
        keep = F.when(reason.isin(*fails), error.cast("boolean")).otherwise(keep)
    if drops:
        keep = F.when(reason.isin(*drops), F.lit(False)).otherwise(keep)
    return labelled.where(F.coalesce(reason.isNull(), F.lit(False)) | keep)
