"""Change data capture for the *collaborazione* source: inserts, updates and deletes made after the initial load.

Updates may arrive late or more than once. Their order is determined only by ``changed_at`` and ``update_id``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import TOTAL_TYPE, total_or_zero
from starmart.operators.history import build_version_history
from starmart.operators.joins import lookup_join, bitmap_filtered_join
from starmart.operators.rows import latest_per_key
from starmart.sources.layers import output_layer, replace_table
from starmart.sources.scratch import materialize
from starmart.sources.tables import COLLABORAZIONE_LANDING, COLLABORAZIONE_UPDATES

LOG_ORDER = ("changed_at", "update_id")
LANDING_COLUMNS = tuple(COLLABORAZIONE_LANDING.schema.names)
VERSIONED_COLUMNS = (
    "importo",
    "settore_dipartimento_area",
    "responsabile",
    "ragione_sociale",
    "durata_dal",
    "durata_al",
)

UNAPPLIED_TABLE = "updates_without_id"
HISTORY_TABLE = "assignment_history"


def is_delete() -> Column:
    """True for an update that deletes its assignment. All other updates contain the full new row."""
    return F.col("op") == "delete"


def filter_upserts(updates: DataFrame) -> DataFrame:
    """Return the upserts, filtering out deletes."""
    return updates.filter(~is_delete())


def get_latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest update for each id. Updates with a null id match no row and are dropped."""
    return latest_per_key(updates.filter(F.isnotnull("id")), ["id"], LOG_ORDER)


def apply_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert or delete all ``target`` rows for each id from ``get_latest_changes``; leave other rows unchanged."""
    unchanged = bitmap_filtered_join(target, changes.select("id"), ["id"], "left_anti")
    return unchanged.unionByName(filter_upserts(changes).select(target.columns))


def landing_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the landing table with the change log merged in, and quarantine updates with a null id."""
    updates = COLLABORAZIONE_UPDATES.read(spark, data_dir)
    merged = apply_changes(
        COLLABORAZIONE_LANDING.read(spark, data_dir), get_latest_changes(updates)
    )
    tables = {
        COLLABORAZIONE_LANDING.name: merged,
        UNAPPLIED_TABLE: updates.filter(F.isnull("id")).distinct(),
    }
    with output_layer(
        spark, out_dir, COLLABORAZIONE_LANDING.name
    ).replace() as snapshot:
        written_tables = snapshot.write_all(tables)
    return written_tables[COLLABORAZIONE_LANDING.name]


def landing_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ids added, removed or changed by merging the change log, with the columns that differ.

    Only ids in the log can differ, so the merged table is never built. Collapsing duplicate rows into one counts as a
    change with no changed columns.
    """
    value_columns = [column for column in LANDING_COLUMNS if column != "id"]
    changes = get_latest_changes(COLLABORAZIONE_UPDATES.read(spark, data_dir))
    after = materialize(
        changes.select(
            "id", F.when(~is_delete(), F.struct(*value_columns)).alias("new")
        ),
        "changes",
    )

    change_flags = [
        F.expr(f"bool_or(NOT ({column} <=> new.{column})) AS {column}")
        for column in value_columns
    ]
    before = (
        lookup_join(
            COLLABORAZIONE_LANDING.read(spark, data_dir), after, ["id"], "inner"
        )
        .groupBy("id")
        .agg(
            F.count("*").alias("rows_before"),
            total_or_zero("importo").alias("total_before"),
            *change_flags,
        )
    )

    exists_before = F.isnotnull("rows_before")
    exists_after = F.isnotnull("new")
    changed_columns = F.array_compact(
        F.array(*[F.when(F.col(column), column) for column in value_columns])
    )
    diff = after.join(before, "id", "left").select(
        "id",
        F.when(~exists_before, "added")
        .when(~exists_after, "removed")
        .otherwise("changed")
        .alias("outcome"),
        F.zeroifnull("rows_before").alias("rows_before"),
        exists_after.cast("bigint").alias("rows_after"),
        (F.zeroifnull("new.importo") - F.zeroifnull("total_before"))
        .cast(TOTAL_TYPE)
        .alias("importo_delta"),
        F.when(exists_after, changed_columns)
        .otherwise(F.array())
        .alias("changed_columns"),
    )
    return diff.filter("rows_before != rows_after OR size(changed_columns) > 0")


def assignment_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history: every logged version of an assignment with its validity interval."""
    updates = COLLABORAZIONE_UPDATES.read(spark, data_dir).filter(F.isnotnull("id"))
    change_log = updates.select("id", "op", *LOG_ORDER, *VERSIONED_COLUMNS).distinct()
    history = build_version_history(
        change_log, "id", *LOG_ORDER, is_version=~is_delete()
    ).select(
        "update_id",
        "id",
        "version_no",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
        *VERSIONED_COLUMNS,
    )
    return replace_table(history, out_dir, HISTORY_TABLE)
