"""The reconciliation of one set of source tables under one policy, as a graph of lazy DataFrames."""

from collections import ChainMap
from collections.abc import Callable, Mapping
from functools import cached_property, partial, wraps

from pyspark.sql import DataFrame, SparkSession

from tieout.functions.sql import any_of, literal, named_columns
from tieout.operators import controls, kpis
from tieout.operators.controls import Control
from tieout.operators.flags import event_flags, settlement_flags
from tieout.operators.joins import broadcast_if_small, union_all
from tieout.operators.key_sets import KeySet
from tieout.operators.matching import ledger, payments, payouts
from tieout.operators.matching.valuation import with_eur_value
from tieout.operators.staging import stage
from tieout.parallel import map_concurrently, run_concurrently
from tieout.policy import DEFAULT_POLICY, Policy
from tieout.shapes import MODEL_SCHEMAS
from tieout.sources.bucketing import bucketed
from tieout.sources.catalog import LINEAGE_COLUMNS, TABLES
from tieout.sources.scratch import materialize
from tieout.sources.tables import Sources, open_sources

# The source tables that exceptions can depend on.
RECONCILED_TABLES = tuple(name for name in TABLES if name != "subscriptions")

# What the invoice controls and the daily figures read of a matched event.
_SHARED_EVENT_COLUMNS = frozenset(
    """financial_event_id event_type original_capture_id invoice_id settlement_id product_id event_at event_date
    currency event_amount event_amount_eur refund_event_count refund_amount refund_amount_eur chargeback_event_count
    chargeback_amount chargeback_amount_eur net_capture_amount net_capture_amount_eur customer_id""".split()
)

# What the payment facts and the daily figures read of an invoice.
_SHARED_INVOICE_COLUMNS = tuple(
    """invoice_id subscription_id customer_id product_id invoice_date due_date invoice_status currency total_amount
    capture_count""".split()
)


def _model(build: Callable[["Books"], DataFrame]) -> cached_property:
    """A property that is planned once and cut to the published shape of the same name."""

    @wraps(build)
    def shaped(books: "Books") -> DataFrame:
        return build(books).selectExpr(*MODEL_SCHEMAS[build.__name__].columns)

    return cached_property(shaped)


class Books:
    """Every model of the reconciliation, as a property. Only the tables that a model needs are opened.

    Properties only plan, with two exceptions that run a job when they are first asked for: ``journal_entries``,
    and ``queue``, which the capture status and the daily figures are built on. The queue also stores the
    matched events, so that the daily figures need not match them again, and the rolled-up ledger, which both
    those events and the payouts are held against.

    The wide models add their columns to one stream of rows rather than joining finished models to each
    other, with all joins on the row's own id first. Events are therefore shuffled three times at most: by
    id, by payout and by invoice.
    """

    def __init__(self, sources: Sources, policy: Policy = DEFAULT_POLICY):
        self.sources = sources
        self.policy = policy
        self._staged: dict[str, DataFrame] = {}
        self._is_ledger_stored = False
        self._shared_entries: DataFrame | None = None
        self._shared_events: DataFrame | None = None
        self._bucketed_postings: DataFrame | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, source_dir: str, policy: Policy = DEFAULT_POLICY
    ) -> "Books":
        return cls(open_sources(spark, source_dir), policy)

    def staged(self, name: str) -> DataFrame:
        if name not in self._staged:
            self._staged[name] = stage(name, self.sources[name])
        return self._staged[name]

    def adopt(self, stored: Mapping[str, DataFrame]) -> None:
        """Read the given models from where a job has stored them, instead of computing them again."""
        for name in MODEL_SCHEMAS.keys() & stored.keys():
            setattr(self, name, stored[name])
        if "reconciliation_exceptions" in stored:
            self.queue = self.reconciliation_exceptions
        if "payment_reconciliation" in stored:
            self.judged_captures = kpis.with_capture_status(
                self.payment_reconciliation,
                "capture_id",
                self.queue,
                self.sources["financial_events"],
            )

    def share_ledger(self) -> None:
        """Roll the journal up now and store it, for callers that run several plans over it."""
        if not self._is_ledger_stored:
            self.entry_totals = materialize(self.entry_totals)
            self._is_ledger_stored = True

    def share_postings(self) -> None:
        """Like :meth:`share_ledger`, but roll up only what events and payouts are held against."""
        self._shared_entries = materialize(
            self.entry_totals.select(*ledger.POSTING_COLUMNS)
        )

    def share_invoices(self) -> None:
        """Count each invoice's captures now and store that for the payment facts, the queue and the daily figures."""
        self.counted_invoices = materialize(
            self.counted_invoices.select(*_SHARED_INVOICE_COLUMNS)
        )

    def bucket_by_event(self) -> None:
        """Store the valued events, their item totals and their postings now, bucketed alike by the event's id.

        Every model that is planned afterwards joins the three without shuffling any of them. Each has one row per
        event, so the buckets are even.
        """
        self.share_ledger()
        sides = (
            (self.events_with_fx, "financial_event_id"),
            (self._event_items, "financial_event_id"),
            (self._event_postings, "source_reference"),
        )
        writes = (partial(bucketed, rows, key) for rows, key in sides)
        self.events_with_fx, self._event_items, self._bucketed_postings = (
            run_concurrently(self.entry_totals.sparkSession, *writes)
        )

    def _share_events(self) -> None:
        """Match the events now, and store the columns that both the queue and the daily figures start from."""
        rules = controls.get_rules_for(controls.EVENT, self.policy)
        needed = (
            controls.referenced_identifiers(controls.EVENT, rules)
            | _SHARED_EVENT_COLUMNS
            | set(LINEAGE_COLUMNS)
        )
        matched = self._matched_events
        self._shared_events = materialize(
            matched.selectExpr(*(name for name in matched.columns if name in needed))
        )
        self._matched_events = self._shared_events

    def create_views(self, *models: str) -> None:
        """Make the named models available to ``spark.sql`` under their own names."""
        for name in models:
            getattr(self, name).createOrReplaceTempView(name)

    # Matching models

    @_model
    def events_with_fx(self) -> DataFrame:
        return with_eur_value(self.staged("financial_events"), self.staged("fx_rates"))

    @cached_property
    def _capture_events(self) -> DataFrame:
        return payments.with_reversals(
            self.events_with_fx.filter(payments.IS_CAPTURE), self.events_with_fx
        )

    @_model
    def capture_lifecycle(self) -> DataFrame:
        return payments.captures_of(self._capture_events)

    @cached_property
    def _captured_invoices(self) -> DataFrame:
        invoices = self.staged("invoices").withColumnRenamed(
            "currency", "invoice_currency"
        )
        captures = (
            self.capture_lifecycle
            if self._shared_events is None
            else payments.captures_of(self._shared_events)
        )
        return payments.with_captures(invoices, captures)

    @_model
    def invoice_payment_summary(self) -> DataFrame:
        return payments.with_attempts(
            self._captured_invoices, self.sources["payment_attempts"]
        )

    @cached_property
    def itemized_events(self) -> DataFrame:
        """Valued events with what their payout items say, but without the payout's header."""
        return self._with_items(self.events_with_fx)

    @cached_property
    def _event_items(self) -> DataFrame:
        return payouts.summarize_items(self.sources["settlement_items"])

    def _with_items(self, events: DataFrame) -> DataFrame:
        return payouts.with_rate_variance(
            payouts.with_item_summary(events, self._event_items)
        )

    @_model
    def event_settlement_mapping(self) -> DataFrame:
        return payouts.with_payout(self.itemized_events, self.staged("settlements"))

    def _with_cash(self, settlements: DataFrame) -> DataFrame:
        totalled = payouts.with_item_totals(
            settlements, self.sources["settlement_items"]
        )
        return payouts.with_receipt(totalled, self.sources["statement_transactions"])

    @_model
    def settlement_bank_context(self) -> DataFrame:
        return self._with_cash(self.staged("settlements"))

    @cached_property
    def entry_totals(self) -> DataFrame:
        """Journal entries in the compact form that the other ledger models start from."""
        return ledger.entry_totals(self.sources["journal_lines"])

    @_model
    def journal_entries(self) -> DataFrame:
        self.share_ledger()
        return ledger.expand_entry_totals(
            self.entry_totals, self.sources["journal_lines"]
        )

    @_model
    def source_reference_summary(self) -> DataFrame:
        return ledger.summarize_postings(self.entry_totals)

    @property
    def _entries(self) -> DataFrame:
        return (
            self.entry_totals if self._shared_entries is None else self._shared_entries
        )

    @property
    def _event_postings(self) -> DataFrame:
        if self._bucketed_postings is None:
            return ledger.summarize_postings(self._entries, "FINANCIAL_EVENT")
        return self._bucketed_postings

    @_model
    def event_accounting_context(self) -> DataFrame:
        return ledger.with_event_postings(self.events_with_fx, self._event_postings)

    @_model
    def settlement_accounting_context(self) -> DataFrame:
        return ledger.with_settlement_postings(
            self.staged("settlements"), self._entries
        )

    # Facts

    def _fully_matched(
        self, events: DataFrame, invoices: DataFrame, *invoice_columns: str
    ) -> DataFrame:
        return (
            self._with_items(events)
            .transform(ledger.with_event_postings, self._event_postings)
            .transform(payouts.with_payout, self.staged("settlements"))
            .transform(payments.with_invoice, invoices, *invoice_columns)
        )

    @property
    def _event_links(self) -> DataFrame:
        """Each event's type, parent and invoice."""
        return (
            self.sources["financial_events"]
            if self._shared_events is None
            else self._shared_events
        )

    @cached_property
    def counted_invoices(self) -> DataFrame:
        """Staged invoices with their ``capture_count``."""
        return payments.with_capture_count(self.staged("invoices"), self._event_links)

    @_model
    def payment_reconciliation(self) -> DataFrame:
        return (
            self._fully_matched(
                self._capture_events,
                self.counted_invoices,
                "capture_count AS invoice_capture_count",
            )
            .transform(payments.with_product, self.sources["products"])
            .select(
                "*",
                *named_columns(capture_currency="currency", **event_flags(self.policy)),
            )
            .transform(payments.captures_of)
        )

    @_model
    def settlement_reconciliation(self) -> DataFrame:
        matched = self._with_cash(self.settlement_accounting_context)
        return matched.select("*", *named_columns(**settlement_flags(self.policy)))

    # Exceptions

    @cached_property
    def _events_with_kin(self) -> DataFrame:
        """Valued events with their reversals, and with whether they are refunds without a parent."""
        reversed_events = payments.with_reversals(
            self.events_with_fx, self.events_with_fx
        )
        return payments.with_refund_validity(
            reversed_events, self.sources["financial_events"]
        )

    @cached_property
    def _matched_events(self) -> DataFrame:
        return self._fully_matched(self._events_with_kin, self.staged("invoices"))

    def _evidence(self, control: Control) -> DataFrame:
        """The least that must be matched to evaluate one control."""
        match control:
            case controls.INVOICE_CAPTURES:
                return self.invoice_payment_summary
            case controls.PRODUCT_MAPPING:
                return payments.with_product(
                    self._captured_invoices, self.sources["products"]
                )
            case controls.CAPTURE_AMOUNTS:
                return payments.with_invoice(
                    self.events_with_fx, self.staged("invoices")
                )
            case controls.REFUNDS:
                return self._events_with_kin
            case controls.SETTLEMENT_TIMING:
                return payouts.with_payout(
                    self.itemized_events, self.staged("settlements")
                )
            case controls.FX_RATES:
                return self.itemized_events
            case controls.EVENT_LEDGER:
                return self.event_accounting_context
            case controls.SETTLEMENT_TOTALS:
                return payouts.with_item_totals(
                    self.staged("settlements"), self.sources["settlement_items"]
                )
            case controls.BANK_RECEIPTS:
                return payouts.with_receipt(
                    self.staged("settlements"), self.sources["statement_transactions"]
                )
            case controls.SETTLEMENT_LEDGER:
                return self.settlement_accounting_context
        raise ValueError(f"unknown control {control}")

    def run_control(self, control: Control) -> DataFrame:
        """The exceptions of one control, reading only the tables that it needs."""
        rules = control.rules(self.policy)
        return controls.evaluate_rules(
            self._evidence(control), control.subject, rules, self.policy
        )

    def _evaluate(
        self, matched: DataFrame, subject: controls.Subject, *carried: str
    ) -> DataFrame:
        rules = controls.get_rules_for(subject, self.policy)
        return controls.evaluate_rules(
            matched, subject, rules, self.policy, [*carried, *LINEAGE_COLUMNS]
        )

    def _with_product(self, rows: DataFrame) -> DataFrame:
        return payments.with_product(rows, self.sources["products"])

    @property
    def _invoice_exceptions(self) -> DataFrame:
        return self._evaluate(
            self._with_product(self.invoice_payment_summary),
            controls.INVOICE,
            "product_id",
        )

    @cached_property
    def raised(self) -> DataFrame:
        """Every exception, from one pass each over invoices, events and payouts, not yet labelled."""
        return (
            self._evaluate(
                self._matched_events,
                controls.EVENT,
                "product_id",
                "psp_fx_rate_variance_ratio",
            )
            .unionByName(self._invoice_exceptions, allowMissingColumns=True)
            .unionByName(
                self._evaluate(self.settlement_reconciliation, controls.SETTLEMENT),
                allowMissingColumns=True,
            )
        )

    def _identified(self, exceptions: DataFrame) -> DataFrame:
        return exceptions.selectExpr(
            "*",
            "concat(exception_code, ':', entity_type, ':', entity_id) AS exception_id",
            f"{literal(self.policy.as_of)} AS as_of_date",
        )

    @_model
    def reconciliation_exceptions(self) -> DataFrame:
        return self._identified(self._with_product(self.raised))

    @cached_property
    def queue(self) -> DataFrame:
        """The exceptions, computed on first use and stored, for plans that read them more than once."""
        self.share_ledger()
        self._share_events()
        return materialize(self.reconciliation_exceptions)

    # The same exceptions, for callers that store the facts anyway

    def _limited_to(self, **tables: DataFrame) -> "Books":
        return Books(ChainMap(tables, self.sources), self.policy)

    def _matched_non_captures(self) -> DataFrame:
        """Match all events but the captures, against just the items, entries and invoices that concern them."""
        events = self.sources["financial_events"].filter(
            f"({payments.IS_CAPTURE}) IS NOT TRUE"
        )
        ids, billed = map_concurrently(
            events.sparkSession,
            lambda key: KeySet(events.select(key).dropna()),
            ("financial_event_id", "invoice_id"),
        ).values()
        part = self._limited_to(
            financial_events=events,
            settlement_items=ids.among(
                self.sources["settlement_items"], "financial_event_id"
            ),
            invoices=billed.among(self.sources["invoices"], "invoice_id"),
        )
        part._shared_entries = ids.among(self._entries, "source_reference")
        reversed_events = payments.with_reversals(
            part.events_with_fx, part.events_with_fx
        )
        return self._with_product(
            part._fully_matched(reversed_events, part.staged("invoices"))
        )

    @cached_property
    def _stored_orphan_refunds(self) -> DataFrame:
        """Only the captures that some refund names are shuffled."""
        events = self.sources["financial_events"]
        refunds = events.filter(payments.IS_REFUND)
        parents = KeySet(refunds.select("original_capture_id").dropna())
        kin = refunds.union(
            parents.among(events.filter(payments.IS_CAPTURE), "financial_event_id")
        )
        return broadcast_if_small(materialize(payments.find_orphan_refunds(kin)))

    def _event_exceptions(self, labelled: DataFrame) -> DataFrame:
        judged = payments.with_orphan_flag(labelled, self._stored_orphan_refunds)
        return self._evaluate(
            judged, controls.EVENT, "product_id", "product_name", "product_family"
        )

    def _suspect_invoice_exceptions(self) -> DataFrame:
        """Attempts and amounts are added up only for the invoices that may break a rule, whatever their attempts."""
        may_break = any_of(
            rule.when for rule in controls.get_rules_for(controls.INVOICE, self.policy)
        )
        counted = self._with_product(self.counted_invoices).selectExpr(
            "*", "BIGINT(NULL) AS successful_attempt_count"
        )
        suspects = KeySet(
            counted.filter(f"{may_break} IS NOT FALSE").select("invoice_id")
        )
        billing = ("invoices", "payment_attempts", "financial_events")
        part = self._limited_to(
            **{
                name: suspects.among(self.sources[name], "invoice_id")
                for name in billing
            }
        )
        # A reversal counts for its capture even if it names another invoice.
        captures = part.events_with_fx.filter(payments.IS_CAPTURE)
        part._capture_events = payments.with_reversals(captures, self.events_with_fx)
        return self._with_product(part._invoice_exceptions)

    def exceptions_beyond_facts(self) -> DataFrame:
        """Raise and store the exceptions of what has no fact table: invoices, and events other than captures."""
        events, of_invoices, _ = run_concurrently(
            self.counted_invoices.sparkSession,
            self._matched_non_captures,
            self._suspect_invoice_exceptions,
            lambda: self._stored_orphan_refunds,
        )
        return materialize(
            union_all([self._event_exceptions(events), of_invoices], fill_missing=True)
        )

    def queue_from_facts(
        self, captures: DataFrame, settlements: DataFrame, others: DataFrame
    ) -> DataFrame:
        """``reconciliation_exceptions`` from the two stored fact tables and the :meth:`exceptions_beyond_facts`.

        The facts hold what the rules ask about a capture or a payout, so none of those is matched again.
        """
        matched = payments.captures_to_events(captures).select(
            "*",
            *named_columns(
                currency="capture_currency", has_settlement="settlement_count > 0"
            ),
        )
        of_payouts = self._evaluate(settlements, controls.SETTLEMENT)
        exceptions = union_all(
            [self._event_exceptions(matched), of_payouts, others], fill_missing=True
        )
        return self._identified(exceptions).select(
            *MODEL_SCHEMAS["reconciliation_exceptions"].columns
        )

    # Daily figures

    @property
    def matched_captures(self) -> DataFrame:
        """Valued captures with their reversals, their invoice and their payout."""
        return payments.captures_of(self._matched_events)

    @cached_property
    def judged_captures(self) -> DataFrame:
        """Captures with their reversals, their invoice and their reconciliation status."""
        queue = self.queue
        return kpis.with_capture_status(
            self.matched_captures, "capture_id", queue, self._event_links
        )

    @cached_property
    def linked_captures(self) -> DataFrame:
        """Captures with the ids of their invoice and payout, not valued."""
        itemized = payouts.with_items(
            self.sources["financial_events"], self.sources["settlement_items"]
        )
        return payments.captures_of(itemized)

    @_model
    def capture_status(self) -> DataFrame:
        return kpis.with_capture_status(
            self.linked_captures,
            "capture_id",
            self.queue,
            self.sources["financial_events"],
        )

    @cached_property
    def invoice_daily(self) -> DataFrame:
        return kpis.invoice_daily(self.counted_invoices, self.policy)

    @cached_property
    def payment_daily(self) -> DataFrame:
        return kpis.payment_daily(self.judged_captures, self.policy)

    @_model
    def finance_daily(self) -> DataFrame:
        exceptions = kpis.exception_daily(self.queue)
        combined = kpis.combine_daily(
            self.invoice_daily, self.payment_daily, exceptions
        )
        return payments.with_product(combined, self.sources["products"])
