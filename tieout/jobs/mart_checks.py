"""Data tests for the four marts, run in full after a build and incrementally on changed files after a refresh.

Both modes produce the same two tables: ``findings`` (the rows and keys that fail a test) and ``summary`` (six control
totals that reconcile the marts to their sources). A row's findings and its contribution to a total depend only on that
row. An incremental check therefore subtracts the results for removed files, adds those for new files, and recounts
only the keys whose row count changed.

The tests use the stored files rather than the refresh's intended changes, so they also catch rows the refresh missed.
"""

from collections import ChainMap
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tieout.functions.sql import literal, is_in
from tieout.operators.joins import union_all
from tieout.operators.key_sets import KeySet
from tieout.operators.matching.payments import IS_CAPTURE
from tieout.operators.quality import findings, invariants, totals
from tieout.operators.waivers import without_waivers
from tieout.parallel import map_concurrently
from tieout.plans.impact import net_changes, union_with_sign
from tieout.policy import Policy
from tieout.shapes import MODEL_SCHEMAS
from tieout.sources.store import TableStore
from tieout.sources.tables import Sources

QUEUE = "reconciliation_exceptions"
CAPTURES = "payment_reconciliation"
PAYOUTS = "settlement_reconciliation"
DAILY_MART = "finance_daily"
MARTS = (QUEUE, CAPTURES, PAYOUTS, DAILY_MART)

_UPSTREAM_TABLES = ("invoices", "financial_events", "settlements")
_IS_KEY_CHECK = is_in("check_name", ("key_lost", "key_invented", "key_repeated"))


class Edition(NamedTuple):
    """A snapshot of the marts, with the warehouse version and the policy it was built from."""

    marts: TableStore
    warehouse: TableStore
    policy: Policy

    def beyond(self, other: "Edition") -> Sources:
        """Return, for each tested table, the rows from files that are in this snapshot but not in ``other``."""

        def read_unshared_files(
            store: TableStore, other_store: TableStore, name: str
        ) -> DataFrame:
            df = store.beyond(other_store, name)
            return store.in_files(name, []).limit(0) if df is None else df

        marts = {
            name: read_unshared_files(self.marts, other.marts, name) for name in MARTS
        }
        return marts | {
            name: read_unshared_files(self.warehouse, other.warehouse, name)
            for name in _UPSTREAM_TABLES
        }


def _run_row_checks(tables: Sources, policy: Policy) -> DataFrame:
    """Run the row-level checks. Exceptions are validated against the policy as originally raised, ignoring waivers."""
    unwaived_marts = {name: without_waivers(tables[name]) for name in MARTS}
    return invariants.find_row_violations(unwaived_marts, invariants.marts(policy))


def _get_actual_and_expected_keys(name: str, tables: Sources) -> list[DataFrame]:
    """Return a mart's actual keys and, for a fact table, its expected keys."""
    actual_keys = tables[name].select(*MODEL_SCHEMAS[name].key)
    if name == CAPTURES:
        return [
            actual_keys,
            tables["financial_events"].filter(IS_CAPTURE).select("financial_event_id"),
        ]
    return (
        [actual_keys, tables["settlements"].select("settlement_id")]
        if name == PAYOUTS
        else [actual_keys]
    )


def _run_key_checks(
    name: str, actual_keys: DataFrame, expected_keys: DataFrame | None = None
) -> DataFrame:
    if expected_keys is None:
        return findings.repeated_keys(actual_keys, name, actual_keys.columns)
    return findings.key_findings(
        findings.key_census(actual_keys, name, actual_keys.columns, expected_keys)
    )


def _record(
    marts: TableStore, failures: Iterable[DataFrame], summary: DataFrame
) -> None:
    marts.replace_all({"findings": union_all(failures), "summary": summary})
    total_mismatches = findings.violations(
        marts["summary"], "marts", ["measure_name"], not_conserved="NOT is_conserved"
    )
    marts.append("findings", total_mismatches)


def check_all(marts: TableStore, sources: Sources, policy: Policy) -> None:
    """Test every row of the stored marts, and add the results to the store's next version."""
    tables = ChainMap(marts, sources)
    key_findings = [
        _run_key_checks(name, *_get_actual_and_expected_keys(name, tables))
        for name in MARTS
    ]
    _record(
        marts,
        [*key_findings, _run_row_checks(tables, policy)],
        totals.compute_conservation_totals(sources, marts, policy),
    )


def check_changes(before: Edition, after: Edition) -> None:
    """Incrementally compute :func:`check_all` results for ``after`` from those of ``before`` and the changed files.

    Three totals are cut off at the as-of date. If that date has changed, the totals are recomputed in full, which
    scans four columns.
    """
    removed = before.beyond(after)
    added = after.beyond(before)
    previous_findings = before.marts["findings"]
    tables = ChainMap(after.marts, after.warehouse)

    def recheck_changed_keys(name: str) -> DataFrame:
        old_and_new_keys = zip(
            _get_actual_and_expected_keys(name, removed),
            _get_actual_and_expected_keys(name, added),
        )
        changed_keys = KeySet(
            *(
                net_changes(union_with_sign(old, new), new.columns).drop("_sign")
                for old, new in old_and_new_keys
            )
        )
        retained_findings = changed_keys.apart_from(
            previous_findings.filter(
                f"model_name = {literal(name)} AND {_IS_KEY_CHECK}"
            ),
            "record_key",
        )
        new_findings = _run_key_checks(
            name,
            *(
                changed_keys.among(keys, *keys.columns)
                for keys in _get_actual_and_expected_keys(name, tables)
            ),
        )
        return retained_findings.unionByName(new_findings)

    key_findings = map_concurrently(
        after.marts.spark, recheck_changed_keys, (QUEUE, CAPTURES, PAYOUTS)
    ).values()
    row_findings = (
        previous_findings.filter(
            f"{is_in('model_name', MARTS)} AND NOT {_IS_KEY_CHECK}"
        )
        .unionByName(_run_row_checks(added, after.policy))
        .exceptAll(_run_row_checks(removed, before.policy))
    )
    if before.policy.as_of == after.policy.as_of:
        delta_totals = (
            totals.compute_conservation_totals(delta, delta, after.policy)
            for delta in (removed, added)
        )
        summary = totals.adjust_conservation_totals(
            before.marts["summary"], *delta_totals
        )
    else:
        summary = totals.compute_conservation_totals(
            after.warehouse, after.marts, after.policy
        )
    _record(
        after.marts,
        [
            *key_findings,
            _run_key_checks(
                DAILY_MART, *_get_actual_and_expected_keys(DAILY_MART, tables)
            ),
            row_findings,
        ],
        summary,
    )
