"""Typed configuration, loaded from `defaults.toml` and an optional overrides file."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import timedelta
from importlib import resources
from pathlib import Path
from typing import Any

from tillhouse.operators.quality import Rule, build_rules

# In these sections and at the top level, keys missing from the defaults are rejected as typos.
_FIXED_SECTIONS = (
    "",
    "tracked_attributes",
    "streaming",
    "compaction",
    "access",
    "workflow",
)


@dataclass(frozen=True)
class WatermarkExtractConfig:
    """Settings for a source table that is extracted incrementally using a watermark column."""

    name: str
    table: str
    watermark_column: str
    lookback_minutes: int = 0


@dataclass(frozen=True)
class PullConfig:
    """Settings for a source table that grows with each pull, including its landing folder."""

    table: str
    folder: str


@dataclass(frozen=True)
class Config:
    """Job settings that a deployment can override; see `defaults.toml`."""

    extracts: Mapping[str, WatermarkExtractConfig]
    pulls: Mapping[str, PullConfig]
    landing_folders: Mapping[str, str]
    rules: Mapping[str, tuple[Rule, ...]]
    tracked_attributes: Mapping[str, list[str]]
    max_bytes_per_batch: int
    rows_per_gate_group: int
    max_typed_fields: int
    cluster_by: Mapping[str, list[str]]
    target_file_bytes: int
    retention: timedelta
    personal_data_group: str
    all_regions_group: str
    workflow_targets: tuple[str, ...]
    look_back: bool
    stop_at_bad_orders: bool
    max_deleted_share: float
    export_root: str

    def with_rules(self, feed_name: str, rule_set: str) -> Config:
        """Return a copy with a feed's rules replaced by those of another `[quality.*]` section."""
        return replace(self, rules={**self.rules, feed_name: self.rules[rule_set]})


def load_config(overrides_path: str | Path | None = None) -> Config:
    """Load the default settings, merged with the TOML file at `overrides_path` if given."""
    settings = tomllib.loads(
        (resources.files(__package__) / "defaults.toml").read_text("utf-8")
    )
    if overrides_path is not None:
        settings = _merge_overrides(
            settings, tomllib.loads(Path(overrides_path).read_text("utf-8"))
        )
    return Config(
        extracts={
            name: WatermarkExtractConfig(name, **entry)
            for name, entry in settings["extracts"].items()
        },
        pulls={name: PullConfig(**entry) for name, entry in settings["pulls"].items()},
        landing_folders=settings["landing_folders"],
        rules={
            name: build_rules(**entry) for name, entry in settings["quality"].items()
        },
        tracked_attributes=settings["tracked_attributes"],
        **settings["streaming"],
        cluster_by=settings["compaction"]["cluster_by"],
        target_file_bytes=settings["compaction"]["target_file_bytes"],
        retention=timedelta(hours=settings["compaction"]["retention_hours"]),
        personal_data_group=settings["access"]["personal_data_group"],
        all_regions_group=settings["access"]["all_regions_group"],
        workflow_targets=tuple(settings["workflow"]["targets"]),
        look_back=settings["workflow"]["look_back"],
        stop_at_bad_orders=settings["workflow"]["stop_at_bad_orders"],
        max_deleted_share=settings["workflow"]["max_deleted_share"],
        export_root=settings["workflow"]["export_root"],
    )


def _merge_overrides(
    base: dict[str, Any], overrides: dict[str, Any], section: str = ""
) -> dict[str, Any]:
    if section in _FIXED_SECTIONS and (unknown_keys := overrides.keys() - base.keys()):
        raise ValueError(
            f"Unknown settings in [{section}]: {', '.join(sorted(unknown_keys))}"
        )
    merged = dict(base)
    for key, value in overrides.items():
        both_dicts = isinstance(value, dict) and isinstance(base.get(key), dict)
        merged[key] = _merge_overrides(base[key], value, key) if both_dicts else value
    return merged
