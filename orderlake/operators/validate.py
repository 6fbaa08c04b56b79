"""Row-level data quality rules and validation policies."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Policy:
    """Named SQL predicates on the seven typed order columns and `order_ts_parsed`.

    A row is valid if every predicate is true. A null result counts as a failure unless
    `loses_undecided` is set. In that case, a row with no other failure is dropped from both
    outputs, as it would be by a pair of `WHERE ok` and `WHERE NOT ok` filters.
    """

    name: str
    rules: Mapping[str, str]
    loses_undecided: bool = False

    def extended(self, name: str, /, **rules: str) -> Self:
        """This policy with further rules, such as `price="unit_price > 0"`."""
        return replace(self, name=name, rules={**self.rules, **rules})

    def verdict(self) -> Column:
        """Combine all rules with AND. The result is nullable and supports predicate pushdown."""
        return F.expr(
            " AND ".join(f"({rule})" for rule in self.rules.values()) or "true"
        )

    def passes(self) -> Column:
        """Return a predicate that is true for valid rows and false otherwise."""
        return self.verdict().eqNullSafe(True)

    def loses(self) -> Column:
        """Return a predicate for dropped rows, which are neither valid nor quarantined."""
        return self.verdict().isNull() if self.loses_undecided else F.lit(False)

    def fails(self, rule_name: str) -> Column:
        """Return a predicate for rows where the given rule is false or null."""
        return F.expr(f"({self.rules[rule_name]}) IS NOT TRUE")

    def failed_rules(self) -> Column:
        """Return the comma-separated names of the rules a row fails, in policy order."""
        return F.concat_ws(
            ",", *(F.when(self.fails(rule_name), rule_name) for rule_name in self.rules)
        )


DEFAULT_POLICY = Policy(
    "default",
    {
        "customer_id": "customer_id IS NOT NULL",
        "product_id": "product_id IS NOT NULL",
        "order_ts": "order_ts IS NOT NULL AND order_ts <> ''",
        "qty": "qty > 0",
    },
)
REFERENCE_POLICY = replace(DEFAULT_POLICY, name="reference", loses_undecided=True)
STRICT_POLICY = DEFAULT_POLICY.extended(
    "strict",
    order_id="order_id IS NOT NULL",
    order_ts_parsed="order_ts_parsed IS NOT NULL",
)
POLICIES = {
    policy.name: policy for policy in (DEFAULT_POLICY, REFERENCE_POLICY, STRICT_POLICY)
}


def passing(orders: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the rows that pass validation."""
    return orders.filter(policy.verdict())


def failing(orders: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the rows that fail validation, with a `reject_reason` listing every failed rule."""
    rejected = orders.filter(~policy.passes() & ~policy.loses())
    return rejected.withColumn("reject_reason", policy.failed_rules())
