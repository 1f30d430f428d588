"""The integration layer: error tables, the name mapping, unpruned dimensions and the wide fact table."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.concurrency import run_concurrently
from starmart.functions.dates import date_key, duration_days
from starmart.operators.dimensions import UNKNOWN_KEY, Dimension, build_dimension
from starmart.operators.joins import lookup_join
from starmart.operators.sizing import can_broadcast
from starmart.operators.star import lookup_keys
from starmart.plans import assignments as A
from starmart.plans import star_schema as S
from starmart.plans.managers import cleansing
from starmart.plans.warehouse.dimensions import build_calendar, select_member_rows
from starmart.plans.warehouse.errors import build_error_rows, error_table_name
from starmart.plans.warehouse.staging import stage_for_fact
from starmart.sources.layers import Layer, Snapshot, output_layer
from starmart.sources.scratch import materialize, scratch_scope

INTEGRATION = "integration"
WIDE_FACT = "it_fact_incarichi"

# State table in which incremental merges track the latest change applied to each id.
APPLIED_CHANGES = "applied_changes"

# Dimensions that require a surrogate key lookup. Calendar keys are computed from the date.
LOOKUP_DIMENSIONS = (S.CLASSIFICATIONS, S.UNITS, S.MANAGERS, S.CONTRACTORS, S.ACTS)


def integration_table_name(dimension: Dimension) -> str:
    """Return the name of a dimension's table in the integration layer."""
    return f"it_dim_{dimension.name}"


def load_integration(
    landing: A.Landing,
    layer: Layer,
    rules: cleansing.NameRules = cleansing.DEFAULT_RULES,
    loaded_at: datetime | None = None,
) -> Snapshot:
    """Rebuild the integration layer from ``landing``.

    Auditing, staging and the dimension builds run concurrently, each reading only the landing columns it needs. The
    fact table is written last. ``rules`` is saved with the layer so that later merges cleanse names consistently.
    """
    loaded_at = loaded_at or datetime.now(UTC)
    error_tables = {
        error_table_name(source): build_error_rows(source, df)
        for source, df in landing.tables.items()
    }
    with scratch_scope(layer.spark), layer.replace(settings=asdict(rules)) as snapshot:
        key_lookups, _, *staged_dfs = run_concurrently(
            layer.spark,
            partial(write_dimensions, snapshot, landing, rules),
            partial(snapshot.write_all, error_tables),
            *[
                partial(stage_for_fact, source, df, loaded_at)
                for source, df in landing.tables.items()
            ],
        )
        snapshot.write(
            WIDE_FACT,
            resolve_keys(staged_dfs, key_lookups).select(*S.WIDE_FACT_COLUMNS),
        )
    return snapshot


def write_dimensions(
    snapshot: Snapshot,
    landing: A.Landing,
    rules: cleansing.NameRules = cleansing.DEFAULT_RULES,
) -> dict[Dimension, DataFrame]:
    """Write the name mapping and the dimensions concurrently, and return the lookups from ``build_key_lookups``."""
    fact_df = landing.fact_rows()

    def write_managers() -> None:
        cleansed_df = cleansing.cleanse_names(
            cleansing.count_title_cased_spellings(fact_df), landing.aliases, rules
        )
        cleansed_df = materialize(cleansed_df, "managers")
        run_concurrently(
            snapshot.spark,
            lambda: snapshot.write(
                integration_table_name(S.MANAGERS),
                build_dimension(cleansed_df, S.MANAGERS),
            ),
            lambda: snapshot.write(
                cleansing.MAPPING_TABLE, cleansing.build_name_mapping(cleansed_df)
            ),
        )

    def write_dimension(dimension: Dimension) -> None:
        if dimension in S.CALENDARS:
            members_df = build_calendar(fact_df, dimension)
        else:
            members_df = build_dimension(
                select_member_rows(fact_df, dimension), dimension
            )
        snapshot.write(integration_table_name(dimension), members_df)

    other_writes = [
        partial(write_dimension, dimension)
        for dimension in S.DIMENSIONS
        if dimension is not S.MANAGERS
    ]
    run_concurrently(snapshot.spark, write_managers, *other_writes)
    return build_key_lookups(snapshot)


def build_key_lookups(integration: Snapshot) -> dict[Dimension, DataFrame]:
    """Return a table mapping staged values to surrogate keys for each lookup dimension.

    For managers, the name mapping is joined to the dimension first, which saves one join on the fact table.
    """
    tables = {
        dimension: integration.read(integration_table_name(dimension))
        for dimension in LOOKUP_DIMENSIONS
    }
    managers_df = tables[S.MANAGERS].select(A.MANAGER, S.MANAGERS.key)
    spellings_df = lookup_join(
        integration.read(cleansing.MAPPING_TABLE), managers_df, [A.MANAGER], "inner"
    )
    manager_lookup_df = spellings_df.select(
        F.col(cleansing.ORIGINAL).alias(A.MANAGER), S.MANAGERS.key
    )
    return tables | {S.MANAGERS: materialize(manager_lookup_df, "manager-keys")}


def get_distinct_natural_keys(staged_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct natural keys to look up in a dimension for the staged rows."""
    return (
        staged_df.withColumn(A.CODE, A.current_code())
        .select(dimension.natural_key)
        .distinct()
    )


def prune_key_lookups(
    staged_df: DataFrame, key_lookups: Mapping[Dimension, DataFrame]
) -> dict[Dimension, DataFrame]:
    """Prune large lookup tables to the keys in a small staged batch, so that they are scanned instead of shuffled."""

    def prune_lookup(dimension: Dimension, lookup_df: DataFrame) -> DataFrame:
        keys_df = get_distinct_natural_keys(staged_df, dimension)
        return (
            lookup_df
            if can_broadcast(lookup_df)
            else lookup_df.join(keys_df, dimension.natural_key, "left_semi")
        )

    return {
        dimension: prune_lookup(dimension, lookup_df)
        for dimension, lookup_df in key_lookups.items()
    }


def resolve_keys(
    staged_dfs: Sequence[DataFrame], key_lookups: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Union the staged sources and add the seven dimension keys and the duration. No row is dropped or duplicated.

    Retired codes are replaced before the lookup, and the original code is preserved in a separate column.
    """
    recoded_dfs = [
        df.withColumns({S.LANDED_CODE: F.col(A.CODE), A.CODE: A.current_code()})
        for df in staged_dfs
    ]
    date_keys = {
        calendar.key: F.coalesce(date_key(day), F.lit(UNKNOWN_KEY))
        for calendar, day in S.CALENDARS.items()
    }
    return lookup_keys(recoded_dfs, key_lookups).withColumns(
        {**date_keys, S.DURATION: duration_days(A.START, A.END)}
    )


def integration_layer_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the integration layer and return its wide fact table: one traceable row per landing row with an amount."""
    return load_integration(
        A.Landing.read(spark, data_dir), output_layer(spark, out_dir, INTEGRATION)
    ).read(WIDE_FACT)
