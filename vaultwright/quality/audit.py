"""Run all vault audits as one job: a data quality gate between a load and downstream consumers."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.operators.frames import union_all
from vaultwright.quality import constraints
from vaultwright.session import materialize, run_concurrently
from vaultwright.sources.warehouse import Warehouse
from vaultwright.vault import Vault

# A source may legitimately change an order's customer or an order line's product.
ADVISORY_AUDITS = ("changed_relationships",)


class AuditError(RuntimeError):
    """Raised in strict mode when a non-advisory audit has findings."""


def audit_vault(vault: Vault, target: Warehouse, strict: bool = False) -> DataFrame:
    """Run the audits concurrently, write each report to `audit_<name>` and count the `findings`.

    Raises:
        AuditError: if `strict` is set and a non-advisory audit has findings.
    """

    def run_audit(
        name: str, audit: Callable[[Vault], DataFrame], count_col: str = ""
    ) -> DataFrame:
        report = target.replace(f"audit_{name}", audit(vault))
        findings = F.sum(count_col) if count_col else F.count("*")
        return report.agg(F.lit(name).alias("audit"), findings.alias("findings"))

    link_violations = materialize(constraints.check_link_uniqueness(vault), "links")
    # Each report has either a count column or one row per finding.
    audits = [
        (
            "primary_keys",
            partial(constraints.primary_keys, target=target),
            "surplus_rows",
        ),
        (
            "foreign_keys",
            partial(constraints.foreign_keys, target=target),
            "orphan_rows",
        ),
        ("required_columns", constraints.required_columns, "null_rows"),
        ("hub_business_keys", constraints.hub_business_keys),
        ("repeated_pairs", lambda _: link_violations.filter("rule = 'pair_twice'")),
        (
            "changed_relationships",
            lambda _: link_violations.filter("rule != 'pair_twice'"),
        ),
        ("value_limits", constraints.value_limits, "beyond_limit"),
        ("one_current_version", constraints.one_current_version),
        ("validity_periods", constraints.validity_periods),
        ("stored_hashes", constraints.stored_hashes),
    ]
    counts = run_concurrently(
        vault.spark, [partial(run_audit, *audit) for audit in audits]
    )
    summary = target.replace("audit_summary", union_all(counts))
    is_failure = (F.col("findings") > 0) & ~F.col("audit").isin(*ADVISORY_AUDITS)
    if strict and (failures := dict(summary.filter(is_failure).collect())):
        raise AuditError(
            f"the vault has findings {failures}; see the reports in {target.root}"
        )
    return summary
