"""Incrementally refresh the exception queue, or all four marts, from a warehouse.

A store records the warehouse version it was built from. A refresh detects changed rows from the files that differ
between the two versions, reconciles only the entities those rows can affect, and replaces their previous results.
The daily metrics are additive, so they are updated by applying deltas. All outputs are validated
(:mod:`tieout.jobs.mart_checks`) and committed together, and the result is identical to a full rebuild.

Changing the as-of date also reconciles the entities dated between the old and new dates. All other exceptions are
carried forward with updated ages, and new or expired waivers are applied without reconciling them again.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tieout.functions.sql import literal, named_columns, is_in
from tieout.jobs.layers import FACT_DATE_COLUMNS, require_no_findings
from tieout.jobs.loading import copy_sources, load_runs
from tieout.jobs.mart_checks import (
    CAPTURES,
    DAILY_MART,
    PAYOUTS,
    QUEUE,
    Edition,
    check_all,
    check_changes,
)
from tieout.jobs.rates import load_rates
from tieout.jobs.waivers import WAIVERS, read_waivers, record_waivers
from tieout.operators import controls, kpis
from tieout.operators.insights import queue
from tieout.operators.joins import union_all
from tieout.operators.key_sets import KeySet, filter_by_keys
from tieout.operators.matching import payments
from tieout.operators.staging import stage
from tieout.operators.waivers import with_waivers, without_waivers
from tieout.parallel import map_concurrently, run_concurrently
from tieout.plans.books import RECONCILED_TABLES, Books
from tieout.plans.impact import (
    EVENT_LINK_COLUMNS,
    Impact,
    build_id_set,
    net_changes,
    union_with_sign,
)
from tieout.policy import DEFAULT_POLICY, Period, Policy
from tieout.session import configure
from tieout.shapes import MODEL_SCHEMAS
from tieout.sources.catalog import INCREMENTAL_TABLES
from tieout.sources.scratch import materialize
from tieout.sources.sorted_table import SortedTable
from tieout.sources.store import TableStore
from tieout.sources.tables import Sources

RefreshFn = Callable[[TableStore, TableStore, Policy], DataFrame]

# Sort keys of the entity-level marts, chosen to co-locate each entity's rows.
_SORT_KEYS = {
    QUEUE: ("entity_id", "entity_type", "exception_code"),
    CAPTURES: ("capture_id",),
    PAYOUTS: ("settlement_id",),
}
# The aggregate tables behind the daily metrics, each with the count column used to detect empty groups.
_DAILY_AGGREGATE_COUNT_COLUMNS = {
    "invoice_daily": "invoice_count",
    "payment_daily": "capture_count",
    "exception_daily": "exception_count",
}
# Payment fact columns required by the daily metrics.
_DAILY_CAPTURE_COLUMNS = tuple(
    """capture_id invoice_id settlement_id product_id capture_date capture_currency capture_amount capture_amount_eur
    refund_amount refund_amount_eur chargeback_amount chargeback_amount_eur net_capture_amount
    net_capture_amount_eur""".split()
)


def _get_sorted_table(store: TableStore, name: str) -> SortedTable:
    return SortedTable(store, name, _SORT_KEYS[name], FACT_DATE_COLUMNS.get(name))


def _replace_waivers(store: TableStore, waivers: DataFrame | None) -> bool:
    """Overwrite the store's waivers with ``waivers`` and return whether they changed."""
    previous_df = store.get(WAIVERS)
    if waivers is None:
        store.forget(WAIVERS)
        return previous_df is not None
    waivers = record_waivers(waivers, store)
    return (
        previous_df is None
        or not net_changes(
            union_with_sign(previous_df, waivers), waivers.columns
        ).isEmpty()
    )


class _IncrementalRefresh:
    """A single refresh of the given marts in ``store``. Falls back to a full rebuild when ``impact`` is None."""

    def __init__(
        self,
        warehouse: TableStore,
        store: TableStore,
        policy: Policy,
        marts: list[str],
        waivers: DataFrame | None,
    ):
        self.warehouse = warehouse
        self.store = store
        self.policy = policy
        self.marts = marts
        self._subject = [
            str(warehouse.root),
            repr(replace(policy, as_of=date.min)),
            marts,
        ]
        self._has_other_waivers = _replace_waivers(store, waivers)
        self.impact = self.earlier = None
        if store.notes.get("built_from") == self._subject:
            previous_warehouse = TableStore(
                warehouse.spark, str(warehouse.root), store.notes["warehouse_version"]
            )
            previous_policy = replace(
                policy, as_of=date.fromisoformat(store.notes["marts_as_of"])
            )
            self.earlier = Edition(
                TableStore(store.spark, str(store.root), store.version),
                previous_warehouse,
                previous_policy,
            )
            self.impact = Impact.between(
                previous_warehouse,
                warehouse,
                Period.crossed(previous_policy.as_of, policy.as_of),
            )
        self.books = Books(self.impact.evidence if self.impact else warehouse, policy)

    def update(self) -> dict[str, DataFrame]:
        """Write the marts and return the deleted and inserted rows of each. All rows of a new mart are inserts."""
        if len(self.marts) > 1:
            if not self.impact:
                return self._rebuild_all()
            self.books.share_postings()
        models = {name: getattr(self.books, name) for name in self.marts}
        models[QUEUE] = self._waived(models[QUEUE])
        write_mart = self._patch if self.impact else self._rebuild
        return map_concurrently(
            self.store.spark, lambda name: write_mart(name, models[name]), models
        )

    def _rebuild_all(self) -> dict[str, DataFrame]:
        """Rebuild the fact tables, then derive the queue from them so each capture and payout is matched only once."""
        books, store = self.books, self.store
        run_concurrently(store.spark, books.share_postings, books.share_invoices)
        capture_changes, payout_changes, other_exceptions = run_concurrently(
            store.spark,
            lambda: self._rebuild(CAPTURES, books.payment_reconciliation),
            lambda: self._rebuild(PAYOUTS, books.settlement_reconciliation),
            books.exceptions_beyond_facts,
        )
        exceptions = self._waived(
            books.queue_from_facts(store[CAPTURES], store[PAYOUTS], other_exceptions)
        )
        return {
            QUEUE: self._rebuild(QUEUE, exceptions),
            CAPTURES: capture_changes,
            PAYOUTS: payout_changes,
        }

    def _waived(self, exceptions: DataFrame) -> DataFrame:
        return (
            with_waivers(exceptions, self.store[WAIVERS], self.policy)
            if WAIVERS in self.store
            else exceptions
        )

    def _rebuild(self, name: str, model_df: DataFrame) -> DataFrame:
        """Overwrite a mart and return its signed changes.

        Fact tables are wide and their month partitions already co-locate related rows, so each task writes the rows
        it matched without a global sort.
        """
        previous_df = self.store.get(name)
        table = _get_sorted_table(self.store, name)
        stored_df = (
            table.replace(model_df, across_files=False)
            if name in FACT_DATE_COLUMNS
            else table.replace(materialize(model_df))
        )
        current_df = stored_df.select(*MODEL_SCHEMAS[name].columns)
        if previous_df is None:
            return union_with_sign(current_df.limit(0), current_df)
        return net_changes(
            union_with_sign(previous_df.select(*current_df.columns), current_df),
            current_df.columns,
        )

    def _patch(self, name: str, model_df: DataFrame) -> DataFrame:
        """Rewrite only the files with changed rows, or the whole queue if the as-of date or waivers changed."""
        sort_key, impact = _SORT_KEYS[name], self.impact
        affected_keys = {
            QUEUE: impact.entities,
            CAPTURES: impact.events,
            PAYOUTS: impact.payouts,
        }[name]
        entity_key = sort_key[: len(affected_keys.keys.columns)]
        old_df, new_df = (
            affected_keys.among(df, *entity_key) for df in (self.store[name], model_df)
        )
        if name == QUEUE and (impact.crossed or self._has_other_waivers):
            unaffected_df = without_waivers(
                affected_keys.apart_from(self.store[name], *entity_key)
            )
            carried_forward_df = self._waived(
                controls.carry_forward_exceptions(unaffected_df, self.policy)
            )
            return materialize(
                self._rebuild(name, new_df.unionByName(carried_forward_df))
            )
        changes = materialize(
            net_changes(union_with_sign(old_df, new_df), model_df.columns)
        )
        _get_sorted_table(self.store, name).exchange(
            KeySet(changes.select(*sort_key)), changes.filter("_sign > 0").drop("_sign")
        )
        return changes

    def check(self) -> None:
        """Run the data tests on the changes, or on all rows if there are no previous test results."""
        if self.earlier and "findings" in self.earlier.marts:
            check_changes(
                self.earlier, Edition(self.store, self.warehouse, self.policy)
            )
        else:
            check_all(self.store, self.warehouse, self.policy)

    def commit(self) -> None:
        self.store.commit(
            built_from=self._subject,
            warehouse_version=self.warehouse.version,
            marts_as_of=str(self.policy.as_of),
        )


def refresh_queue(
    warehouse: TableStore, store: TableStore, policy: Policy
) -> DataFrame:
    """Refresh the queue in ``store`` from the warehouse and return the opened, closed and changed exceptions."""
    refresh = _IncrementalRefresh(warehouse, store, policy, [QUEUE], waivers=None)
    changes = refresh.update()[QUEUE]
    # Data test results from a previous build are now stale.
    for name in ("findings", "summary"):
        store.forget(name)
    refresh.commit()
    before_df, after_df = (
        changes.filter(sign_filter).drop("_sign")
        for sign_filter in ("_sign < 0", "_sign > 0")
    )
    return queue.filter_material_changes(queue.diff_queues(before_df, after_df))


def _compute_daily_aggregates(
    invoices: DataFrame, events: DataFrame, marts: Sources, policy: Policy
) -> dict[str, DataFrame]:
    """Aggregate invoices (with capture counts) and captures by day, using their related events and exceptions."""
    captures = kpis.with_capture_status(
        marts[CAPTURES], "capture_id", marts[QUEUE], events
    )
    return {
        "invoice_daily": kpis.invoice_daily(invoices, policy),
        "payment_daily": kpis.payment_daily(captures, policy),
    }


def _get_affected_capture_keys(
    impact: Impact, captures: DataFrame, queue_changes: DataFrame
) -> KeySet:
    """Return the keys of captures whose amounts or status may have changed.

    An exception on a payout affects every capture in that payout.
    """
    status_changes = net_changes(
        queue_changes, ["entity_type", "entity_id", "exception_status"]
    )
    invoice_keys, payout_keys, event_keys = map_concurrently(
        captures.sparkSession,
        lambda entity_types: build_id_set(
            status_changes.filter(is_in("entity_type", entity_types)).select(
                "entity_id"
            )
        ),
        (("INVOICE",), ("SETTLEMENT",), ("CAPTURE", "FINANCIAL_EVENT")),
    ).values()
    return build_id_set(
        impact.events.keys,
        event_keys.keys,
        filter_by_keys(
            captures, invoice_id=invoice_keys, settlement_id=payout_keys
        ).select("capture_id"),
        event_keys.among(impact.after["financial_events"], "financial_event_id").select(
            "original_capture_id"
        ),
    )


def _compute_daily_contribution(
    invoice_keys: KeySet,
    capture_keys: KeySet,
    sources: Sources,
    marts: Sources,
    policy: Policy,
) -> Sources:
    """Run :func:`_compute_daily_aggregates` on only the given invoices and captures."""
    event_links = sources["financial_events"].select(*EVENT_LINK_COLUMNS)
    events, facts = run_concurrently(
        invoice_keys.keys.sparkSession,
        lambda: materialize(
            filter_by_keys(
                event_links, invoice_id=invoice_keys, original_capture_id=capture_keys
            )
        ),
        lambda: materialize(
            capture_keys.among(
                marts[CAPTURES].select(*_DAILY_CAPTURE_COLUMNS), "capture_id"
            )
        ),
    )
    linked_ids = facts.selectExpr(
        "explode(array(capture_id, invoice_id, settlement_id))"
    )
    related_exceptions = build_id_set(
        linked_ids, events.select("financial_event_id")
    ).among(marts[QUEUE], "entity_id")
    invoices = payments.with_capture_count(
        stage("invoices", invoice_keys.among(sources["invoices"], "invoice_id")), events
    )
    return _compute_daily_aggregates(
        invoices, events, {CAPTURES: facts, QUEUE: related_exceptions}, policy
    )


def _update_daily_aggregates(
    refresh: _IncrementalRefresh, queue_changes: DataFrame
) -> dict[str, DataFrame]:
    """Return the stored aggregates with the affected rows' old contribution subtracted and their new one added."""
    impact = refresh.impact
    store = refresh.store
    previous_marts = refresh.earlier.marts
    capture_keys = _get_affected_capture_keys(impact, store[CAPTURES], queue_changes)

    def compute_contribution(
        sources: Sources, marts: Sources, policy: Policy, sign_filter: str
    ) -> Sources:
        exceptions = kpis.exception_daily(queue_changes.filter(sign_filter))
        return {
            **_compute_daily_contribution(
                impact.invoices, capture_keys, sources, marts, policy
            ),
            "exception_daily": exceptions,
        }

    old, new = run_concurrently(
        store.spark,
        lambda: compute_contribution(
            impact.before, previous_marts, refresh.earlier.policy, "_sign < 0"
        ),
        lambda: compute_contribution(impact.after, store, refresh.policy, "_sign > 0"),
    )

    def apply_delta(name: str) -> DataFrame:
        stored_df = previous_marts[name]
        measure_types = {
            column: dtype
            for column, dtype in stored_df.dtypes
            if column not in kpis.DAILY_KEY
        }
        return (
            union_with_sign(
                old[name].select(*stored_df.columns),
                new[name].select(*stored_df.columns).union(stored_df),
            )
            .groupBy(*kpis.DAILY_KEY)
            .agg(
                *named_columns(
                    **{
                        column: f"CAST(sum(_sign * {column}) AS {dtype})"
                        for column, dtype in measure_types.items()
                    }
                )
            )
            .filter(f"{_DAILY_AGGREGATE_COUNT_COLUMNS[name]} > 0")
        )

    return {name: apply_delta(name) for name in _DAILY_AGGREGATE_COUNT_COLUMNS}


def _summarize_changes(name: str, mart_df: DataFrame, changes: DataFrame) -> DataFrame:
    net_by_key = (
        changes.groupBy(*MODEL_SCHEMAS[name].key)
        .agg(*named_columns(net="sum(_sign)"))
        .select("net")
    )
    return net_by_key.union(mart_df.selectExpr("NULL")).agg(
        *named_columns(
            mart_name=literal(name),
            row_count="count_if(net IS NULL)",
            inserted_count="count_if(net > 0)",
            updated_count="count_if(net = 0)",
            deleted_count="count_if(net < 0)",
        )
    )


def refresh_marts(
    warehouse: TableStore,
    store: TableStore,
    policy: Policy,
    waivers: DataFrame | None = None,
    stop_on_failure: bool = False,
) -> DataFrame:
    """Refresh the four marts in ``store`` from the warehouse and return the changed row counts for each.

    The marts are fully rebuilt on the first run, and whenever the warehouse location or a policy threshold changes.
    If ``waivers`` is given, the queue also includes each exception's ``original_status`` and ``waiver_id``.

    The data test ``findings`` and ``summary`` are published with the marts. With ``stop_on_failure``, any finding
    raises :class:`~tieout.errors.DataTestError` instead, and the previous version remains current.
    """
    previous_marts = TableStore(store.spark, str(store.root), store.version)
    refresh = _IncrementalRefresh(warehouse, store, policy, list(_SORT_KEYS), waivers)
    changes = refresh.update()
    if refresh.impact:
        aggregates = _update_daily_aggregates(refresh, changes[QUEUE])
    else:
        aggregates = _compute_daily_aggregates(
            refresh.books.counted_invoices, warehouse["financial_events"], store, policy
        )
        aggregates["exception_daily"] = kpis.exception_daily(store[QUEUE])
    stored_aggregates = store.replace_all(
        {
            name: aggregates[name].drop("amount_reconciliation_rate")
            for name in _DAILY_AGGREGATE_COUNT_COLUMNS
        }
    )
    enriched_df = payments.with_product(
        kpis.combine_daily(*stored_aggregates.values()), warehouse["products"]
    )
    daily_df = store.replace(
        DAILY_MART, enriched_df.select(*MODEL_SCHEMAS[DAILY_MART].columns)
    )
    refresh.check()
    if stop_on_failure:
        require_no_findings(store)
    refresh.commit()
    changes[DAILY_MART] = net_changes(
        union_with_sign(previous_marts.get(DAILY_MART, daily_df.limit(0)), daily_df),
        daily_df.columns,
    )
    return union_all(
        _summarize_changes(name, store[name], mart_changes)
        for name, mart_changes in changes.items()
    )


def _get_sibling_warehouse(store: TableStore, inputs: Sources) -> TableStore:
    warehouse = TableStore(store.spark, str(store.root / "warehouse"))
    if not warehouse:
        copy_sources(inputs, warehouse, RECONCILED_TABLES)
    return warehouse


def load_and_refresh(
    inputs: Sources, store: TableStore, policy: Policy, refresh_fn: RefreshFn
) -> DataFrame:
    """Load the landed files in ``inputs`` into a ``warehouse`` under the store's root, then refresh the store from it.

    The first call initializes the warehouse with a copy of the source tables and builds the store from that copy.
    Each step commits independently, so an interrupted call is safe to retry. The inputs are never modified.
    """
    warehouse = _get_sibling_warehouse(store, inputs)
    initial_warehouse = TableStore(store.spark, str(warehouse.root), version=1)

    def load() -> None:
        tables = [
            table for table in INCREMENTAL_TABLES if table.name in RECONCILED_TABLES
        ]
        load_runs(inputs["delivery_records"], warehouse, tables=tables)
        load_rates(inputs["fx_files"], warehouse)

    run_concurrently(
        store.spark,
        load,
        lambda: None if store else refresh_fn(initial_warehouse, store, policy),
    )
    return refresh_fn(warehouse, store, policy)


def move_marts(
    inputs: Sources,
    store: TableStore,
    initial_as_of: date,
    policy: Policy,
    waivers: DataFrame,
) -> DataFrame:
    """Move the marts from ``initial_as_of`` to the policy's as-of date and return the resulting queue.

    The first call copies the source tables into a ``warehouse`` under the store's root and builds the initial marts.
    """
    warehouse = _get_sibling_warehouse(store, inputs)
    if not store:
        refresh_marts(warehouse, store, replace(policy, as_of=initial_as_of), waivers)
    refresh_marts(warehouse, store, policy, waivers)
    return store[QUEUE]


def follow_warehouse(
    spark: SparkSession,
    warehouse_dir: str,
    marts_dir: str,
    *,
    policy: Policy = DEFAULT_POLICY,
    waiver_file: str | None = None,
    stop_on_failure: bool = False,
) -> DataFrame:
    """Refresh the marts in ``marts_dir``, reconciling only entities affected by warehouse loads or the as-of date.

    The waivers in ``waiver_file`` replace the stored ones, so omitting it revokes all waivers.
    """
    warehouse = TableStore(configure(spark), warehouse_dir)
    store = TableStore(spark, marts_dir)
    waivers = read_waivers(spark, waiver_file) if waiver_file else None
    return refresh_marts(warehouse, store, policy, waivers, stop_on_failure)
