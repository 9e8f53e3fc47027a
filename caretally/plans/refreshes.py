"""Propagate merged loads from the materialized staging models to the marts."""

from pyspark.sql import DataFrame

from caretally.models.cost import compute_benchmarked_costs
from caretally.models.layers import Layers, publish_view
from caretally.models.staging import visit_table
from caretally.models.volume import monthly_counts, with_cumulative_count
from caretally.plans.provider_totals import ProviderTotals
from caretally.sources.merging import refresh_summary


def refresh_volume(layers: Layers) -> DataFrame:
    """Recompute the months whose visits have changed, rebuild the mart, and return the volume."""
    name = "int_encounter_volume"
    volume = layers.warehouse.table(name)
    visits = visit_table(layers.warehouse)
    refresh_summary(
        volume, visits, "encounter_month", monthly_counts, with_cumulative_count
    )
    layers[name] = publish_view(name, volume.read())
    layers.store("mart_encounter_volume_trend")
    return layers[name]


def refresh_costs(layers: Layers) -> DataFrame:
    """Update each NPI's totals from the changed visits, and return the rebuilt cost mart.

    A change to one clinician affects their peers' benchmarks and ranks, so both cost tables are
    fully rewritten. They have one row per clinician, and rebuilding them does not scan the visits.
    """
    totals = ProviderTotals(layers.warehouse, visit_table(layers.warehouse)).current()
    layers.store(
        "int_cost_per_wrvu", compute_benchmarked_costs(layers["stg_employees"], totals)
    )
    return layers.store("mart_cost_per_wrvu")
