"""Layers that name the tables they read, refreshed upstream first.

Layers are declared in any order.  Those that do not depend on each other are built
side by side, and a layer that fails stops only what depends on it.  Every table is
stored in complete versions, so after a failure its readers keep the one before.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import dataclass
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.layers import layer_path
from strata.sinks import commit_versions, current_versions, read_version, write_version

log = logging.getLogger(__name__)

STORED, FAILED, SKIPPED = "stored", "failed", "skipped"


@dataclass(frozen=True)
class NamedLayer:
    """A table, the tables it reads, and a function of those tables, in that order, that builds it."""

    name: str
    build: Callable[..., DataFrame]
    reads: tuple[str, ...] = ()


@dataclass(frozen=True)
class Outcome:
    """What a refresh did to a layer, and the error if it failed."""

    state: str
    error: BaseException | None = None


def upstream_order(layers: Iterable[NamedLayer], root: str) -> TopologicalSorter:
    """The layers as a graph that gives out each name after those it reads.

    Raises ``ValueError`` for a name declared twice, an unknown upstream name or a cycle.
    """
    layers = list(layers)
    names = [layer.name for layer in layers]
    for name in names:
        layer_path(root, name)
    if repeated := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(f"declared more than once: {', '.join(repeated)}")
    for layer in layers:
        if unknown := sorted(set(layer.reads) - set(names)):
            raise ValueError(f"layer {layer.name!r} reads unknown tables: {', '.join(unknown)}")
    order = TopologicalSorter({layer.name: layer.reads for layer in layers})
    try:
        order.prepare()
    except CycleError as exc:
        raise ValueError(f"layers read each other in a circle: {' -> '.join(exc.args[1])}") from exc
    return order


def refresh_graph(
    spark: SparkSession, layers: Iterable[NamedLayer], root: str, fmt: str = "parquet", max_parallel: int = 4
) -> dict[str, Outcome]:
    """Recompute all layers under ``root`` and say what became of each one.

    Nothing is written if the graph is not sound; see :func:`upstream_order`.  A
    layer reads the versions that this refresh stored.  If one of its upstream
    tables failed or was skipped, it is skipped and keeps its version.  Failures
    are logged and returned, not raised.
    """
    layers = list(layers)
    order = upstream_order(layers, root)
    known = {layer.name: layer for layer in layers}
    outcomes: dict[str, Outcome] = {}

    def refresh(layer: NamedLayer) -> None:
        versions = current_versions(spark, root)
        built = layer.build(*(read_version(spark, root, versions[name]) for name in layer.reads))
        commit_versions(spark, root, {layer.name: write_version(built, root, layer.name, fmt)})

    with ThreadPoolExecutor(max_parallel) as pool:
        running: dict[Future, str] = {}
        while order.is_active():
            for name in order.get_ready():
                if all(outcomes[read].state == STORED for read in known[name].reads):
                    running[pool.submit(refresh, known[name])] = name
                else:
                    outcomes[name] = Outcome(SKIPPED)
                    order.done(name)
            for task in wait(running, return_when=FIRST_COMPLETED).done if running else ():
                name, error = running.pop(task), task.exception()
                if error is not None:
                    log.error("layer %r failed: %s", name, error)
                outcomes[name] = Outcome(FAILED, error) if error else Outcome(STORED)
                order.done(name)
    return outcomes


def graph_report(spark: SparkSession, layers: Iterable[NamedLayer], root: str, outcomes: Mapping[str, Outcome]) -> DataFrame:
    """One row per layer: ``layer, upstreams, state``, and ``rows`` and latest ``ts`` of its table as it is stored now.

    Both are NULL for a layer that was never stored.
    """
    versions = current_versions(spark, root)
    parts = []
    for layer in layers:
        if layer.name in versions:
            counts = read_version(spark, root, versions[layer.name]).agg(F.count("*").alias("rows"), F.max("ts").alias("ts"))
        else:
            counts = spark.range(1).select(F.lit(None).cast("long").alias("rows"), F.lit(None).cast("timestamp").alias("ts"))
        upstreams = F.array(*map(F.lit, sorted(layer.reads))).cast("array<string>")
        parts.append(counts.select(
            F.lit(layer.name).alias("layer"), upstreams.alias("upstreams"), F.lit(outcomes[layer.name].state).alias("state"), "rows", "ts"
        ))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionAll(part)
    return report
