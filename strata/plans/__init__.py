"""Layered refreshes: stored layers, refresh order and deployment targets."""

from strata.concurrent import TasksFailedError, run_side_by_side
from strata.plans.graph import NamedLayer, Outcome, graph_report, refresh_graph
from strata.plans.layers import (
    Layer,
    bronze_ingest,
    counted_layers,
    layer_path,
    materialize,
    read_upstream,
    refresh_layers,
    silver_enrich,
    stored_format,
)
from strata.plans.targets import Target, default_target, find_target, load_targets, storage_location

__all__ = [
    "Layer",
    "NamedLayer",
    "Outcome",
    "TasksFailedError",
    "Target",
    "bronze_ingest",
    "counted_layers",
    "default_target",
    "find_target",
    "graph_report",
    "layer_path",
    "load_targets",
    "materialize",
    "read_upstream",
    "refresh_graph",
    "refresh_layers",
    "run_side_by_side",
    "silver_enrich",
    "storage_location",
    "stored_format",
]
