"""Jobs that incrementally update stored layers without rebuilding them from the applications.

An update first writes a change log of the affected persons, then rewrites their year partitions in the staging and
analytic layers. Each step is idempotent, so an interrupted job can simply be rerun.
"""

import hashlib
import json
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.domain import ALLOCATIONS, APPLICATIONS, KEY, YEAR
from aidlens.functions.times import utc_date
from aidlens.operators import benefits, layers
from aidlens.operators.benefits import Catalog
from aidlens.operators.counting import broadcast_if_small
from aidlens.operators.lineage import fingerprints
from aidlens.plans.layers import read_inputs, store_analytic, store_staging
from aidlens.session import run_concurrently
from aidlens.sources.outputs import OutputFolder, get_partition_values
from aidlens.sources.tables import SCHEMAS, filter_by_years, create_empty_df, read_table
from aidlens.sources.workspace import checkpoint

__all__ = [
    "late_allocation_reload",
    "apply_late_allocations",
    "catalog_revision_backfill",
    "apply_catalog_revision",
]

REVISED_CATALOG = "revised_catalog"


def late_allocation_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the layers as of each year's end, merge late-arriving allocations, and return the change log.

    An allocation is late if it was loaded after its year had ended in UTC. To update existing layers, run
    `apply_late_allocations` instead.
    """
    out = OutputFolder(spark, output_dir, "late_allocation_reload")
    applications, allocations, catalog = read_inputs(spark, data_dir)
    build_baseline = partial(
        _build_layers,
        out,
        applications,
        allocations.filter(~_is_late_arriving()),
        catalog,
    )
    _, late_codes = run_concurrently(
        spark, build_baseline, partial(_get_late_codes, allocations)
    )
    return _merge_codes(out, late_codes, catalog)


def apply_late_allocations(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Merge late-arriving allocations into the layers in `output_dir` and return the persons whose benefits changed.

    Only affected year partitions are rewritten. The change log is written under `changes` and stays the same when
    the same late allocations are reapplied.
    """
    out = OutputFolder(spark, output_dir)
    return _merge_codes(
        out,
        _get_late_codes(read_table(spark, data_dir, ALLOCATIONS)),
        _read_current_catalog(out, data_dir),
    )


def catalog_revision_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    revision: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build the layers, revise the catalog, and return the persons whose valid benefits or benefit type changed.

    To update existing layers, run `apply_catalog_revision` instead.
    """
    out = OutputFolder(spark, output_dir, "catalog_revision_backfill")
    applications, allocations, catalog = read_inputs(spark, data_dir)
    revised_catalog = catalog.revised(revision)
    _build_layers(out, applications, allocations, catalog)
    return _reclassify(out, revised_catalog)


def apply_catalog_revision(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    revision: Mapping[str, str] | None = None,
) -> DataFrame:
    """Reclassify the applicants in `output_dir` using a revised catalog and return the change log.

    `revision` maps codes to their new kind; by default all codes under review become scholarships. Applicants whose
    outcome is resolved as a result are added to the analytic layer. Only affected year partitions are rewritten.
    Writes the change log under `changes` and the catalog to `revised_catalog`, which later updates of these layers
    use instead of the catalog in `data_dir`.
    """
    out = OutputFolder(spark, output_dir)
    return _reclassify(out, _read_current_catalog(out, data_dir).revised(revision))


def _is_late_arriving() -> Column:
    return F.year(utc_date("loaded_at")) > F.col(YEAR)


def _get_late_codes(allocations: DataFrame) -> DataFrame:
    return checkpoint(benefits.person_codes(allocations.filter(_is_late_arriving())))


def _build_layers(
    out: OutputFolder, applications: DataFrame, allocations: DataFrame, catalog: Catalog
) -> None:
    store_analytic(out, *store_staging(out, applications, allocations, catalog))


def _read_current_catalog(out: OutputFolder, data_dir: str) -> Catalog:
    if out.has(REVISED_CATALOG):
        return Catalog.from_table(out.read_table(REVISED_CATALOG))
    return Catalog.from_table(read_table(out.spark, data_dir, "benefit_catalog"))


def _merge_codes(
    out: OutputFolder, new_codes: DataFrame, catalog: Catalog
) -> DataFrame:
    n_persons, digest = fingerprints(new_codes).first()
    additions = broadcast_if_small(new_codes, n_persons)
    staging = filter_by_years(
        _read_staging(out, catalog), get_partition_values(new_codes, YEAR)
    )
    changes = layers.benefit_changes(staging, additions, catalog)
    return _apply_update(
        out,
        f"late-{digest[:16]}",
        changes,
        lambda df: layers.merge_allocations(df, additions, catalog),
    )


def _reclassify(out: OutputFolder, catalog: Catalog) -> DataFrame:
    entries = sorted(catalog.kinds.items())
    out.write_table(
        REVISED_CATALOG,
        out.spark.createDataFrame(entries, SCHEMAS["benefit_catalog"]).coalesce(1),
    )
    digest = hashlib.sha256(json.dumps(entries).encode()).hexdigest()
    changes = layers.reclassification_changes(_read_staging(out, catalog), catalog)
    return _apply_update(
        out,
        f"catalog-{digest[:16]}",
        changes,
        lambda df: benefits.with_benefit_columns(df, catalog),
    )


def _read_staging(out: OutputFolder, catalog: Catalog) -> DataFrame:
    """Read the staging layer, or build an empty one if it has no data files to infer the schema from."""
    if out.has("staging") and not out.has_files("staging"):
        applicants, allocations = (
            create_empty_df(out.spark, SCHEMAS[name])
            for name in (APPLICATIONS, ALLOCATIONS)
        )
        return layers.to_staging(layers.population(applicants), allocations, catalog)
    return out.read_table("staging")


def _apply_update(
    out: OutputFolder,
    name: str,
    changes: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert pending changes into this update's change log, then apply `transform` to the affected years."""
    log_table = f"changes/{name}"
    if out.has(log_table):
        changes = changes.unionByName(
            out.read_table(log_table, changes.schema).join(
                changes, [YEAR, KEY], "left_anti"
            )
        )
    out.write_partitions(log_table, changes, YEAR)
    change_log = out.read_table(log_table, changes.schema)
    if years := get_partition_values(change_log, YEAR):
        affected_df = filter_by_years(out.read_table("staging"), years)
        scope = checkpoint(
            affected_df.select(
                YEAR, *layers.get_provenance_columns(affected_df)
            ).distinct()
        )
        store_analytic(
            out,
            filter_by_years(
                out.replace_rows("staging", transform(affected_df), scope), years
            ),
            scope,
        )
    return change_log
