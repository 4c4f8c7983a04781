"""Threshold rules loaded from successive rules files.

A rules file holds the whole set of rules at one time.  Each file is checked
before anything is taken from it: one bad row refuses the file, and the rules
stay as the last good file left them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from climatrail.operators import history, quality
from climatrail.plans import checks
from climatrail.plans.jobs import DimensionStore
from climatrail.plans.warehouse import Warehouse
from climatrail.session import materialize
from climatrail.sources.tables import read_rules_csv

RULE_COLUMNS = ["rule_sk", "rule_id", "site_source_id", "metric_type", "min_allowed", "max_allowed",
                "criticality_level", "description"]


def load_rule_files(w: Warehouse, dims: DimensionStore, paths: Iterable[str]) -> DataFrame:
    """Load rules files in order and publish the rule dimension; returns what was stored.

    A rule gets a new version when its change time is later than that of its
    latest one.  Rules missing from a file stay in force, and loading a file
    again adds nothing.  Sites are those of ``w``.
    """
    staged = "stg_conformity_rules"
    for path in paths:
        file = Warehouse(w.spark, w.folder, tables={"conformity_rules": read_rules_csv(w.spark, path)})
        file.site_pairs = w.site_pairs
        refused = quality.failed_count(quality.run_checks(file.stg_conformity_rules, staged, checks.STAGING[staged])) > 0
        if refused and dims.exists("snapshot_rules"):
            continue
        # The history exists, if only as an empty table, once any file was looked at.
        found = file.snapshot_rules.limit(0) if refused else file.snapshot_rules
        dims.write("snapshot_rules", materialize(dims.history("snapshot_rules", found, "rule_id")))
    return dims.write("dim_conformity_rules", history.as_dimension(dims.read("snapshot_rules"), RULE_COLUMNS))
