"""Find the invoices, events and payouts that source changes can affect, and the rows needed to match them again.

References are followed from both the old and the new version of a row, so an item that moves to another payout
affects both payouts. Each step is a key set lookup, so no source table is shuffled unless the key set is large.

Moving the as-of date in either direction affects entities dated in the crossed range and events paid out in it.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from tieout.functions.dates import within
from tieout.functions.sql import literal, named_columns
from tieout.operators.joins import asof_join, union_all
from tieout.operators.key_sets import KeySet, filter_by_keys
from tieout.operators.matching.payments import IS_CAPTURE, IS_REVERSAL
from tieout.operators.matching.valuation import with_reference_rate
from tieout.operators.staging import stage
from tieout.parallel import map_concurrently, run_concurrently
from tieout.plans.books import RECONCILED_TABLES
from tieout.policy import Period
from tieout.sources.scratch import materialize
from tieout.sources.store import TableStore
from tieout.sources.tables import Sources

_EVENT_ID = "financial_event_id"
EVENT_LINK_COLUMNS = (_EVENT_ID, "event_type", "original_capture_id", "invoice_id")


def net_changes(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum ``_sign`` (-1 for removed rows, 1 for added rows) by ``columns`` and drop groups that net to zero."""
    return (
        changes.groupBy(*columns)
        .agg(*named_columns(_sign="sum(_sign)"))
        .filter("_sign != 0")
    )


def union_with_sign(removed: DataFrame, added: DataFrame) -> DataFrame:
    """Union removed and added rows, tagging them with a ``_sign`` of -1 and 1 respectively."""
    return removed.selectExpr("*", "-1 AS _sign").unionByName(
        added.selectExpr("*", "1 AS _sign")
    )


def get_changed_rows(
    before: TableStore, after: TableStore, table_name: str
) -> DataFrame:
    """Return the row-level diff between two versions of a table, skipping files common to both."""
    removed = before.beyond(after, table_name)
    added = after.beyond(before, table_name)
    empty_df = after.in_files(table_name, []).limit(0)
    changes = union_with_sign(
        empty_df if removed is None else removed, empty_df if added is None else added
    )
    return (
        changes
        if removed is None or added is None
        else materialize(net_changes(changes, empty_df.columns))
    )


def build_id_set(*id_dfs: DataFrame) -> KeySet:
    """Build a key set from single-column DataFrames, dropping nulls because they reference no row."""
    return KeySet(*(df.dropna() for df in id_dfs))


class Impact:
    """Impact analysis of the ``changes`` between the ``before`` and ``after`` versions of the source tables.

    ``crossed_period`` is the date range that the as-of date moved across, or ``None`` if it is unchanged.

    Attributes:
        invoices, events, payouts: The IDs whose exceptions or facts may differ. For all others, only aging can change.
        entities: All affected entities, keyed by ID and type as in the exception queue.
    """

    def __init__(
        self,
        before: Sources,
        after: Sources,
        changes: Mapping[str, DataFrame],
        crossed_period: Period | None,
    ):
        self.before = before
        self.after = after
        self._changes = changes
        self.crossed = crossed_period
        self._spark = after["invoices"].sparkSession
        self._moved_events, self._edited_invoices, self._touched_lines = (
            run_concurrently(
                self._spark,
                self._find_moved_events,
                self._find_edited_invoices,
                self._find_touched_lines,
            )
        )
        self.invoices, self.events, self.payouts = run_concurrently(
            self._spark, self._find_invoices, self._find_events, self._find_payouts
        )
        by_type = dict(
            INVOICE=self.invoices,
            CAPTURE=self.events,
            FINANCIAL_EVENT=self.events,
            SETTLEMENT=self.payouts,
        )
        self.entities = KeySet(
            *(
                ids.keys.selectExpr("*", literal(entity_type))
                for entity_type, ids in by_type.items()
            )
        )

    @classmethod
    def between(
        cls, before: TableStore, after: TableStore, crossed_period: Period | None = None
    ) -> "Impact":
        """Compute the impact of all changes between two versions of a warehouse."""
        changes = map_concurrently(
            after.spark,
            lambda name: get_changed_rows(before, after, name),
            RECONCILED_TABLES,
        )
        return cls(
            before,
            {name: after[name] for name in RECONCILED_TABLES},
            changes,
            crossed_period,
        )

    def _on_crossed_days(self, table_name: str, date_column: str) -> DataFrame:
        return self.after[table_name].filter(
            within(date_column, self.crossed) if self.crossed else "false"
        )

    def _crossed_events(self) -> DataFrame:
        """Return events in the crossed period, using timestamp bounds to allow Parquet predicate pushdown."""
        if not self.crossed:
            return self.after["financial_events"].limit(0)
        start = literal(self.crossed.start)
        end = literal(self.crossed.end)
        period_filter = (
            f"event_at >= TIMESTAMP({start}) AND event_at < TIMESTAMP({end} + 1)"
        )
        return self.after["financial_events"].filter(period_filter)

    def _crossed_payouts(self) -> DataFrame:
        return self._on_crossed_days("settlements", "settlement_date").select(
            "settlement_id"
        )

    def _revalued_events(self) -> DataFrame:
        """Return events whose reference FX rate changed, scanning only from the earliest affected date onward."""
        events = stage("financial_events", self.after["financial_events"])
        if self._changes["fx_rates"].isEmpty():
            return events.limit(0)
        rate_versions = [
            stage("fx_rates", tables["fx_rates"])
            for tables in (self.before, self.after)
        ]
        rate_dates = (
            union_all(rate_versions)
            .selectExpr("currency", "rate_date AS event_date")
            .distinct()
        )
        rate_comparison = materialize(
            union_all(with_reference_rate(rate_dates, rates) for rates in rate_versions)
            .groupBy("currency", *named_columns(_since="event_date"))
            .agg(
                *named_columns(
                    _differs="count(DISTINCT struct(reference_fx_rate, reference_fx_rate_date)) > 1"
                )
            )
        )
        (first_change_date,) = (
            rate_comparison.filter("_differs").selectExpr("min(_since)").first()
        )
        candidate_events = events.filter(
            f"event_at >= TIMESTAMP({literal(first_change_date)})"
        )
        return asof_join(
            candidate_events, rate_comparison, "currency", "event_date", "_since"
        ).filter("_differs")

    def _find_moved_events(self) -> DataFrame:
        """Materialize the ``EVENT_LINK_COLUMNS`` of inserted, updated, deleted and revalued events."""
        changed_dfs = (self._changes["financial_events"], self._revalued_events())
        return materialize(
            union_all(events.select(*EVENT_LINK_COLUMNS) for events in changed_dfs)
        )

    def _find_edited_invoices(self) -> KeySet:
        """Return IDs of invoices that changed or whose product was added, deleted or renamed, ignoring redeliveries."""
        product_changes = net_changes(
            self._changes["products"], ["product_id", "product_name", "product_family"]
        )
        affected = build_id_set(product_changes.select("product_id")).among(
            self.after["invoices"], "product_id"
        )
        return build_id_set(
            *(
                invoices.select("invoice_id")
                for invoices in (self._changes["invoices"], affected)
            )
        )

    def _find_touched_lines(self) -> DataFrame:
        """Return the references on all lines of changed entries, since one edit can affect whether the lines agree."""
        changed = self._changes["journal_lines"]
        entry_lines = KeySet(changed.select("journal_entry_id")).among(
            self.after["journal_lines"], "journal_entry_id"
        )
        references = (
            lines.select("source_reference_type", "source_reference")
            for lines in (changed, entry_lines)
        )
        return materialize(union_all(references).distinct())

    def _reposted(self, reference_type: str) -> DataFrame:
        type_matches_or_null = (
            f"coalesce(source_reference_type = {literal(reference_type)}, true)"
        )
        return self._touched_lines.filter(type_matches_or_null).select(
            "source_reference"
        )

    def _find_invoices(self) -> KeySet:
        invoices_in_period = self._on_crossed_days("invoices", "invoice_date")
        affected_dfs = (
            self._changes["payment_attempts"],
            self._moved_events.filter(IS_CAPTURE),
            invoices_in_period,
        )
        return build_id_set(
            self._edited_invoices.keys,
            *(df.select("invoice_id") for df in affected_dfs),
        )

    def _find_events(self) -> KeySet:
        event_changes = self._changes["financial_events"]
        events = self.after["financial_events"]
        header_columns = [
            "settlement_id",
            "settlement_date",
            "status",
            "bank_reference",
        ]
        changed_payouts = net_changes(
            self._changes["settlements"], header_columns
        ).select("settlement_id")
        capture_ids, invoice_ids, payout_ids = run_concurrently(
            self._spark,
            lambda: build_id_set(event_changes.filter(IS_CAPTURE).select(_EVENT_ID)),
            lambda: build_id_set(
                event_changes.filter(IS_CAPTURE).select("invoice_id"),
                self._edited_invoices.keys,
            ),
            lambda: build_id_set(changed_payouts, self._crossed_payouts()),
        )
        affected_dfs = (
            self._moved_events,
            self._crossed_events(),
            self._changes["settlement_items"],
            capture_ids.among(events, "original_capture_id"),
            invoice_ids.among(events, "invoice_id"),
            payout_ids.among(self.after["settlement_items"], "settlement_id"),
        )
        return build_id_set(
            *(df.select(_EVENT_ID) for df in affected_dfs),
            self._moved_events.filter(IS_REVERSAL).select("original_capture_id"),
            self._reposted("FINANCIAL_EVENT"),
        )

    def _find_payouts(self) -> KeySet:
        payment_references = build_id_set(
            self._changes["statement_transactions"].select("payment_reference")
        )
        credited = payment_references.among(self.after["settlements"], "bank_reference")
        affected_dfs = (
            self._changes["settlements"],
            self._changes["settlement_items"],
            credited,
            self._crossed_payouts(),
        )
        return build_id_set(
            *(df.select("settlement_id") for df in affected_dfs),
            self._reposted("SETTLEMENT"),
        )

    def _billing_evidence(self) -> dict[str, DataFrame]:
        events = self.after["financial_events"]
        affected_events = materialize(
            self.events.among(events.select(*EVENT_LINK_COLUMNS), _EVENT_ID)
        )
        event_ids = build_id_set(
            self.events.keys, affected_events.select("original_capture_id")
        )
        invoice_ids = build_id_set(
            self.invoices.keys, affected_events.select("invoice_id")
        )
        related = filter_by_keys(
            events,
            financial_event_id=event_ids,
            original_capture_id=self.events,
            invoice_id=invoice_ids,
        )
        return {
            "financial_events": related,
            "invoices": invoice_ids.among(self.after["invoices"], "invoice_id"),
            "payment_attempts": self.invoices.among(
                self.after["payment_attempts"], "invoice_id"
            ),
        }

    def _payout_evidence(self) -> dict[str, DataFrame]:
        items = self.after["settlement_items"]
        headers = self.after["settlements"]
        payout_ids = build_id_set(
            self.payouts.keys,
            self.events.among(items, _EVENT_ID).select("settlement_id"),
        )
        references = build_id_set(
            self.payouts.among(headers, "settlement_id").select("bank_reference")
        )
        return {
            "settlement_items": filter_by_keys(
                items, financial_event_id=self.events, settlement_id=self.payouts
            ),
            "settlements": payout_ids.among(headers, "settlement_id"),
            "statement_transactions": references.among(
                self.after["statement_transactions"], "payment_reference"
            ),
        }

    def _ledger_evidence(self) -> dict[str, DataFrame]:
        lines = self.after["journal_lines"]
        referencing_dfs = (
            ids.among(lines, "source_reference") for ids in (self.events, self.payouts)
        )
        entry_ids = KeySet(*(df.select("journal_entry_id") for df in referencing_dfs))
        return {"journal_lines": entry_ids.among(lines, "journal_entry_id")}

    @cached_property
    def evidence(self) -> Sources:
        """The source rows needed to reconcile the affected entities.

        These include some related entities, such as a refund's parent capture. The inputs for those entities are
        incomplete, so callers must exclude them from the model output.
        """
        table_groups = run_concurrently(
            self._spark,
            self._billing_evidence,
            self._payout_evidence,
            self._ledger_evidence,
        )
        tables = {name: df for group in table_groups for name, df in group.items()}
        return {
            **self.after,
            **map_concurrently(
                self._spark, lambda name: materialize(tables[name]), tables
            ),
        }
