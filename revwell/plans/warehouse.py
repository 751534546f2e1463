"""The warehouse build as one lazy dependency graph.

``Warehouse`` wires the load, transformation, signal and KPI jobs together
from a folder of raw extracts.  Each step is a DataFrame built once per
instance; nothing runs until an action, so Catalyst sees (and prunes) the
whole plan of whatever result is asked for.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwell.functions.dates import AS_OF, CALENDAR_END, CALENDAR_START
from revwell.operators import billing, contracts, dimensions, kpis, revenue, signals, support, telemetry
from revwell.operators.common import LoadResult
from revwell.sources.raw import RawSources


class Warehouse:
    """Star-schema tables and KPIs derived from the raw extracts under ``source_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        as_of: dt.date = AS_OF,
        calendar_start: dt.date = CALENDAR_START,
        calendar_end: dt.date | None = None,
        ticket_grain: str = "day",
        persist: bool = False,
        exact_term: bool = False,
        arrived_before: dt.datetime | None = None,
        conform: bool = False,
    ):
        self.spark = spark
        self.persist = persist
        self._persisted: list[DataFrame] = []
        self.raw = RawSources(spark, source_dir, arrived_before, conform)
        self.as_of = as_of
        self.calendar_start = calendar_start
        # Without an end of its own the calendar covers the whole year of ``as_of``.
        self.calendar_end = calendar_end or max(CALENDAR_END, dt.date(as_of.year, 12, 31))
        self.ticket_grain = ticket_grain
        self.exact_term = exact_term

    def _hub(self, df: DataFrame) -> DataFrame:
        """A table many branches read: computed once per run when ``persist`` is set.

        Blocks spill to disk rather than fail, and lost blocks are recomputed
        from lineage, so losing an executor costs time, not results.
        """
        if not self.persist:
            return df
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(df)
        return df

    def _hub_load(self, load: LoadResult) -> LoadResult:
        return LoadResult(self._hub(load.accepted), load.rejects)

    def release(self) -> None:
        """Drop the persisted tables of this warehouse."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    # -- dimensions --------------------------------------------------------
    @cached_property
    def calendar(self) -> DataFrame:
        return dimensions.build_calendar(self.spark, self.calendar_start, self.calendar_end)

    @cached_property
    def reference_loads(self) -> dict[str, LoadResult]:
        r = self.raw
        return dimensions.load_reference_dimensions(r.regions, r.account_managers, r.products)

    @cached_property
    def customers_load(self) -> LoadResult:
        r = self.raw
        return self._hub_load(dimensions.load_customers(r.customers, r.regions, r.account_managers))

    @property
    def customers(self) -> DataFrame:
        return self.customers_load.accepted

    # -- contracts ---------------------------------------------------------
    @cached_property
    def contracts_load(self) -> LoadResult:
        r = self.raw
        return self._hub_load(contracts.upsert_contracts(r.contracts, self.customers, r.products, r.account_managers))

    @property
    def contracts(self) -> DataFrame:
        return self.contracts_load.accepted

    @cached_property
    def schedule(self) -> DataFrame:
        return self._hub(contracts.revenue_schedule(self.contracts, self.calendar, self.exact_term))

    @cached_property
    def billing_schedule(self) -> DataFrame:
        return contracts.billing_schedule(self.contracts, self.calendar)

    @cached_property
    def renewals(self) -> DataFrame:
        return self._hub(contracts.derive_renewals(self.contracts))

    # -- billing -----------------------------------------------------------
    @cached_property
    def invoices_load(self) -> LoadResult:
        return self._hub_load(billing.load_invoices(self.raw.invoices, self.contracts, self.customers))

    @property
    def invoices(self) -> DataFrame:
        return self.invoices_load.accepted

    @cached_property
    def payments_load(self) -> LoadResult:
        return self._hub_load(billing.payment_facts(self.raw.payments, self.invoices))

    @property
    def payments(self) -> DataFrame:
        return self.payments_load.accepted

    @cached_property
    def settled_invoices(self) -> DataFrame:
        return self._hub(billing.settle_invoices(self.invoices, self.payments, self.contracts, self.as_of))

    # -- revenue, usage, tickets ------------------------------------------
    @cached_property
    def revenue(self) -> DataFrame:
        return self._hub(
            revenue.revenue_movements(self.schedule, self.renewals, self.settled_invoices, self.contracts, self.as_of)
        )

    @cached_property
    def usage(self) -> DataFrame:
        return self._hub(telemetry.usage_rollup(self.raw.usage_events, self.contracts, self.raw.products))

    @cached_property
    def tickets_load(self) -> LoadResult:
        return self._hub_load(support.ticket_facts(self.raw.ticket_events))

    @property
    def tickets(self) -> DataFrame:
        return self.tickets_load.accepted

    # -- signals -----------------------------------------------------------
    @cached_property
    def usage_signals(self) -> DataFrame:
        return signals.usage_signals(self.usage)

    @cached_property
    def payment_signals(self) -> DataFrame:
        return signals.payment_signals(self.payments, self.settled_invoices)

    @cached_property
    def support_signals(self) -> DataFrame:
        return signals.support_signals(self.tickets, self.ticket_grain)

    @cached_property
    def renewal_signals(self) -> DataFrame:
        return signals.renewal_signals(self.revenue, self.renewals)

    @cached_property
    def revenue_signals(self) -> DataFrame:
        return signals.revenue_signals(
            self.revenue,
            signals.usage_signal_parts(self.usage),
            signals.payment_signal_parts(self.payments, self.settled_invoices),
            self.support_signals,
            # months without a renewal due have no row; listing all revenue months first would build the fact twice
            signals.renewal_month_keys(self.renewals).withColumn("upcoming_renewal_flag", F.lit(1)),
        )

    @cached_property
    def risk_flags(self) -> DataFrame:
        return signals.risk_flags(self.revenue_signals)

    @cached_property
    def health_components(self) -> DataFrame:
        return signals.health_components(self.revenue_signals)

    @cached_property
    def health_scores(self) -> DataFrame:
        return signals.health_score(self.revenue_signals)

    # -- KPIs --------------------------------------------------------------
    def kpi_revenue_leakage(self) -> DataFrame:
        return kpis.kpi_revenue_leakage(self.revenue, self.calendar)

    def kpi_nrr(self) -> DataFrame:
        return kpis.kpi_nrr(self.revenue, self.calendar)

    def kpi_churn_rate(self) -> DataFrame:
        return kpis.kpi_churn_rate(self.revenue, self.calendar)

    def kpi_gross_renewal_rate(self) -> DataFrame:
        return kpis.kpi_gross_renewal_rate(self.renewals)

    def kpi_at_risk_revenue(self) -> DataFrame:
        return kpis.kpi_at_risk_revenue(self.risk_flags, self.calendar)

    def kpi_discount_rate(self) -> DataFrame:
        return kpis.kpi_discount_rate(self.contracts)

    def kpi_dso(self) -> DataFrame:
        return kpis.kpi_dso(self.payments)

    def kpi_customer_health(self) -> DataFrame:
        return kpis.kpi_customer_health(self.health_scores, self.calendar)

    def kpi_results(self) -> dict[str, DataFrame]:
        """The eight KPI results by name."""
        return {
            "kpi_revenue_leakage": self.kpi_revenue_leakage(),
            "kpi_nrr": self.kpi_nrr(),
            "kpi_gross_renewal_rate": self.kpi_gross_renewal_rate(),
            "kpi_churn_rate": self.kpi_churn_rate(),
            "kpi_at_risk_revenue": self.kpi_at_risk_revenue(),
            "kpi_discount_rate": self.kpi_discount_rate(),
            "kpi_dso": self.kpi_dso(),
            "kpi_customer_health": self.kpi_customer_health(),
        }


class StarWarehouse(Warehouse):
    """The same tables and KPIs, read from a star written by ``refresh_star``.

    Building the star once and running every report from it cuts the lineage:
    each report reads the stored facts (month-partitioned where large) instead
    of re-running the loads, schedules and settlement from the raw extracts.
    The raw folder still serves the reports that read raw telemetry or the
    contract feed.
    """

    def __init__(self, spark: SparkSession, star_dir: str, source_dir: str, **kwargs):
        super().__init__(spark, source_dir, **kwargs)
        self.star_dir = star_dir

    def _stored(self, name: str) -> DataFrame:
        from revwell.sources.sinks import read_table

        return read_table(self.spark, self.star_dir, name)

    def _stored_load(self, name: str, columns: tuple[str, ...], source_table: str) -> LoadResult:
        rejects = self._stored("rejects").where(f"source_table = '{source_table}'")
        return LoadResult(self._stored(name).select(*columns), rejects)

    @cached_property
    def calendar(self) -> DataFrame:
        return self._stored("dim_date")

    @cached_property
    def customers_load(self) -> LoadResult:
        return self._stored_load("dim_customer", dimensions.CUSTOMER_COLUMNS, "customers")

    @cached_property
    def contracts_load(self) -> LoadResult:
        return self._stored_load("fact_contracts", contracts.CONTRACT_COLUMNS, "contracts")

    @cached_property
    def renewals(self) -> DataFrame:
        return self._stored("fact_renewals")

    @cached_property
    def invoices_load(self) -> LoadResult:
        return self._stored_load("fact_invoices", billing.INVOICE_COLUMNS, "invoices")

    @cached_property
    def payments_load(self) -> LoadResult:
        return self._stored_load("fact_payments", billing.PAYMENT_COLUMNS, "payments")

    @cached_property
    def settled_invoices(self) -> DataFrame:
        return self._stored("fact_invoices")

    @cached_property
    def revenue(self) -> DataFrame:
        return self._stored("fact_revenue_monthly").select(*revenue.REVENUE_COLUMNS)

    @cached_property
    def usage(self) -> DataFrame:
        return self._stored("fact_usage").select(*telemetry.USAGE_COLUMNS)

    @cached_property
    def tickets_load(self) -> LoadResult:
        return self._stored_load("fact_tickets", support.TICKET_COLUMNS, "ticket_events")
