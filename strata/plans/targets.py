"""Deployment targets: where each target's layers are stored and published."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

@dataclass(frozen=True)
class Target:
    """One deployment target of the bundle."""

    target: str
    is_default: bool
    mode: str
    workspace_root: str
    storage_root: str
    catalog: str | None
    schema_name: str | None


def load_targets(df: DataFrame) -> list[Target]:
    """Read a targets table into :class:`Target` values, in name order."""
    fields = [f for f in Target.__dataclass_fields__]
    rows = list(df.select(*fields).orderBy("target").toLocalIterator())
    names = [r["target"] for r in rows]
    if len(set(names)) != len(names):
        raise ValueError("target names must be unique")
    roots = [r["storage_root"].rstrip("/") for r in rows]
    if len(set(roots)) != len(roots):
        raise ValueError("targets must not share a storage root; they would overwrite each other's tables")
    return [Target(**r.asDict()) for r in rows]


def default_target(targets: list[Target]) -> Target:
    """The one target marked as default."""
    found = [t for t in targets if t.is_default]
    if len(found) != 1:
        raise ValueError(f"expected one default target, found {len(found)}")
    return found[0]


def find_target(targets: list[Target], name: str) -> Target:
    """The target called ``name``; names compare case-sensitively."""
    for t in targets:
        if t.target == name:
            return t
    raise KeyError(f"no target named {name!r}")


def storage_location(storage_base: str, storage_root: str) -> str:
    """Physical folder of a target's storage root, kept exactly as given.

    ``storage_root`` is the target's folder in the deployment's file system
    (``/pipelines/<bundle>-<target>``); ``storage_base`` is where that file
    system is mounted for this session -- a bucket URI on a cluster, a
    scratch folder in tests.  Hyphens and case are kept.  A root that names its
    own file system (``dbfs:/pipelines/...``) is a complete location already.
    """
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", storage_root):
        return storage_root.rstrip("/")
    return storage_base.rstrip("/") + "/" + storage_root.lstrip("/")
