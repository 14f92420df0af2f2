"""The shared stages of the study, built lazily from one data folder.

``Study`` wires the raw inputs through cleaning, the line rollup, tags and
the weekly panel. Stages are plain lazy DataFrames; the weekly panel and lag
panel are small, reused by every model, and can be cut from their lineage
with ``materialise=True`` so that model jobs never re-read the order lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from mixmodel import config
from mixmodel.operators import cleaning, panel, timeseries
from mixmodel.session import Intermediates, cut_lineage
from mixmodel.sources import sheets
from mixmodel.sources.tables import Inputs


class Study:
    """Stages of the weekly revenue study for one data folder.

    ``segments=None`` keeps every sub-category instead of the modelled three.
    """

    def __init__(self, spark: SparkSession, data_dir: str,
                 keys: Sequence[str] = config.SEGMENT_KEYS,
                 segments: Sequence[str] | None = config.SEGMENTS,
                 materialise: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.keys = tuple(keys)
        self.segments = segments
        self.materialise = materialise
        self.inputs = Inputs(spark, data_dir)
        self.intermediates = Intermediates()
        self._sheet_rows: dict[str, int] = {}

    # -- side tables -------------------------------------------------------
    def sheet_rows(self, name: str) -> int:
        """Row count of a raw sheet, counted once when first needed; each
        shaped side table has at most this many rows (12 per sheet row for
        the monthly score), which bounds what the joins broadcast."""
        if name not in self._sheet_rows:
            self._sheet_rows[name] = getattr(self.inputs, name).count()
        return self._sheet_rows[name]

    @cached_property
    def calendar(self) -> DataFrame:
        return sheets.sale_calendar(self.inputs.sale_days)

    @cached_property
    def nps(self) -> DataFrame:
        return sheets.nps_monthly(self.inputs.nps_sheet)

    @cached_property
    def media(self) -> DataFrame:
        return sheets.media_weekly_rates(self.inputs.media_sheet)

    @cached_property
    def products(self) -> DataFrame:
        return sheets.product_list(self.inputs.product_sheet)

    # -- order lines ---------------------------------------------------------
    @cached_property
    def valid(self) -> DataFrame:
        """Valid lines with every raw column, for jobs on products, customers or days."""
        return cleaning.valid_order_lines(self.inputs.order_lines, self.segments)

    @cached_property
    def clean(self) -> DataFrame:
        return cleaning.clean_order_lines(self.inputs.order_lines, self.calendar,
                                          self.segments,
                                          calendar_rows=self.sheet_rows("sale_days"))

    @cached_property
    def rollup(self) -> DataFrame:
        """The one pass over the order lines; every later stage reads this."""
        df = panel.rollup_lines(self.clean, self.keys)
        return cut_lineage(df) if self.materialise else df

    @cached_property
    def avg_mrp(self) -> DataFrame:
        return panel.avg_mrp_by_vertical(self.rollup)

    @cached_property
    def tags(self) -> DataFrame:
        return panel.product_tags(self.avg_mrp, self.products)

    @cached_property
    def tagged(self) -> DataFrame:
        return panel.tag_rollup(self.rollup, self.products,
                                product_rows=self.sheet_rows("product_sheet"))

    # -- panels --------------------------------------------------------------
    @cached_property
    def panel(self) -> DataFrame:
        """Weekly panel from the rollup. With ``materialise`` the rollup is
        already cut, so rebuilding the panel costs a pass over a table of
        segments x weeks x verticals rows, never the order lines."""
        return panel.weekly_panel(self.tagged, self.nps, self.media, self.keys,
                                  nps_rows=12 * self.sheet_rows("nps_sheet"),
                                  media_rows=self.sheet_rows("media_sheet"))

    @cached_property
    def lag_panel(self) -> DataFrame:
        df = timeseries.lag_panel(self.panel, self.keys)
        return cut_lineage(df) if self.materialise else df
