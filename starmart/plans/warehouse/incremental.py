"""Incrementally update the warehouse from the change log, preserving the surrogate keys used by facts and reports."""

from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.concurrency import run_concurrently
from starmart.operators.dimensions import (
    SOURCE,
    UNKNOWN_KEY,
    Dimension,
    assign_surrogate_keys,
    distinct_member_versions,
    upsert_dimension,
    deduplicate_members,
)
from starmart.operators.joins import join_on, lookup_join, bitmap_filtered_join
from starmart.operators.numbering import next_number
from starmart.operators.rows import union_all
from starmart.operators.star import lookup_keys, prune_dimension
from starmart.plans import assignments as A
from starmart.plans import star_schema as S
from starmart.plans.landing.changes import (
    LOG_ORDER,
    apply_changes,
    get_latest_changes,
    filter_upserts,
)
from starmart.plans.managers import cleansing
from starmart.plans.warehouse import integration as I
from starmart.plans.warehouse import mart as M
from starmart.plans.warehouse.dimensions import (
    build_calendar,
    dim_contractor,
    select_member_rows,
)
from starmart.plans.warehouse.errors import build_error_rows, error_table_name
from starmart.plans.warehouse.refresh import Warehouse
from starmart.plans.warehouse.staging import stage_for_fact
from starmart.sources.layers import Layer, Snapshot, output_layer
from starmart.sources.revisions import replace_rows
from starmart.sources.scratch import materialize, scratch_scope
from starmart.sources.tables import COLLABORAZIONE_UPDATES

# The source that the change log applies to.
CDC_SOURCE = A.COLLABORAZIONE

_ROW_KEY = (SOURCE, A.ROW_NUMBER)


def merge_change_log(
    warehouse: Warehouse, landing: A.Landing, updates_df: DataFrame
) -> Snapshot:
    """Apply a change log to a warehouse that was loaded from ``landing``, and return the new mart.

    Apart from key values, row numbers and load times, the result equals a full refresh from the merged landing table.
    Applied changes are tracked, so logs may be cumulative, overlap or arrive out of order.

    Only changed rows go through auditing, staging and key lookup, and only files containing changed rows or members
    are rewritten. Scans of a few columns and the amount reconciliation still scale with the size of the warehouse.
    """
    spark = warehouse.integration.spark
    before = warehouse.integration.current()
    with scratch_scope(spark):
        with warehouse.integration.replace(settings=before.settings) as after:
            changes_df = _record_new_changes(
                before, after, get_latest_changes(updates_df)
            )
            merged = apply_changes(
                landing.tables[CDC_SOURCE], after.read(I.APPLIED_CHANGES)
            )
            merged = replace(landing, tables={**landing.tables, CDC_SOURCE: merged})
            merge = _IncrementalMerge(before, after, merged, changes_df)
            (deletes_df, inserts_df), _ = run_concurrently(
                spark, merge.revise_star, merge.revise_errors
            )

        if (
            warehouse.mart.is_loaded()
            and warehouse.mart.current().built_from == before.name
        ):
            return _update_mart(warehouse.mart, after, merged, deletes_df, inserts_df)
        return M.publish_mart(after, warehouse.mart, reconcile_with=merged)


def _record_new_changes(
    before: Snapshot, after: Snapshot, changes_df: DataFrame
) -> DataFrame:
    """Record and return the changes that are newer than the last change applied to the same id."""
    if I.APPLIED_CHANGES not in before.schemas:
        return after.write(I.APPLIED_CHANGES, changes_df)
    log_position = F.struct(*LOG_ORDER)
    joined_df = changes_df.join(
        before.read(I.APPLIED_CHANGES).select("id", log_position.alias("applied")),
        "id",
        "left",
    )
    changes_df = materialize(
        joined_df.filter(F.isnull("applied") | (log_position > F.col("applied"))).drop(
            "applied"
        ),
        "changes",
    )
    replace_rows(before, after, I.APPLIED_CHANGES, changes_df.select("id"), changes_df)
    return changes_df


@dataclass(frozen=True)
class _IncrementalMerge:
    """Builds the next integration snapshot from the previous one. ``merged`` holds the updated landing tables."""

    before: Snapshot
    after: Snapshot
    merged: A.Landing
    changes: DataFrame

    def revise_errors(self) -> None:
        """Replace the error rows of the changed ids with the errors found in their new rows."""
        errors_df = build_error_rows(CDC_SOURCE, filter_upserts(self.changes))
        replace_rows(
            self.before,
            self.after,
            error_table_name(CDC_SOURCE),
            self.changes.select("id"),
            errors_df,
        )
        for source in set(A.SOURCES) - {CDC_SOURCE}:
            self.after.inherit(self.before, error_table_name(source))

    def revise_star(self) -> tuple[DataFrame, DataFrame]:
        """Update the dimensions and the wide fact table, and return the deleted and inserted fact rows."""
        spark = self.after.spark
        fact_df = self.before.read(I.WIDE_FACT)
        cdc_fact_df = fact_df.filter(F.col(SOURCE) == CDC_SOURCE.label)
        stale_df, staged_df = run_concurrently(
            spark,
            lambda: materialize(
                bitmap_filtered_join(
                    cdc_fact_df, self._changed_ids, [A.ID], "left_semi"
                ),
                "outgoing",
            ),
            lambda: stage_for_fact(
                CDC_SOURCE,
                filter_upserts(self.changes),
                first_row=next_number(cdc_fact_df, A.ROW_NUMBER),
            ),
        )
        affected_df = union_all(
            [stale_df.withColumn(A.CODE, F.col(S.LANDED_CODE)), staged_df]
        )
        merged_fact_df = union_all([self._kept, staged_df])
        run_concurrently(
            spark,
            *[
                partial(self._revise, dimension, affected_df, merged_fact_df)
                for dimension in S.DIMENSIONS
            ]
        )

        key_lookups = I.build_key_lookups(self.after)
        to_reclassify_df = self._rows_with_moved_codes()
        reclassified_df = lookup_keys(
            [to_reclassify_df.drop(S.CLASSIFICATIONS.key)],
            {S.CLASSIFICATIONS: key_lookups[S.CLASSIFICATIONS]},
        )
        inserts_df = union_all(
            [
                I.resolve_keys(
                    [staged_df], I.prune_key_lookups(staged_df, key_lookups)
                ),
                reclassified_df,
            ]
        )
        deletes_df = stale_df.union(to_reclassify_df)
        inserts_df = materialize(inserts_df.select(*S.WIDE_FACT_COLUMNS), "entering")
        replace_rows(
            self.before,
            self.after,
            I.WIDE_FACT,
            deletes_df.select(*_ROW_KEY),
            inserts_df,
        )
        return deletes_df, inserts_df

    @property
    def _changed_ids(self) -> DataFrame:
        return self.changes.select(F.col("id").alias(A.ID))

    @cached_property
    def _kept(self) -> DataFrame:
        fact_df = self.before.read(I.WIDE_FACT)
        is_cdc_source = F.col(SOURCE) == CDC_SOURCE.label
        return fact_df.filter(~is_cdc_source).union(
            bitmap_filtered_join(
                fact_df.filter(is_cdc_source), self._changed_ids, [A.ID], "left_anti"
            )
        )

    def _revise(
        self, dimension: Dimension, affected_df: DataFrame, merged_fact_df: DataFrame
    ) -> None:
        """Update a dimension. Only attributes require the landing tables; the rest comes from ``merged_fact_df``."""
        if dimension in S.CALENDARS:
            self.after.write(
                I.integration_table_name(dimension),
                build_calendar(merged_fact_df, dimension),
            )
        elif dimension is S.MANAGERS:
            rules = cleansing.NameRules(**self.before.settings)
            affected_managers_df, cleansed_df = (
                cleansing.cleanse_names(
                    cleansing.count_manager_spellings(df), self.merged.aliases, rules
                )
                for df in (affected_df, merged_fact_df)
            )
            cleansed_df = materialize(cleansed_df, "managers")
            self.after.write(
                cleansing.MAPPING_TABLE, cleansing.build_name_mapping(cleansed_df)
            )
            self._revise_members(dimension, affected_managers_df, cleansed_df)
        elif dimension.attributes:
            self._revise_members(
                dimension,
                affected_df,
                select_member_rows(self.merged.fact_rows(), dimension),
            )
        else:
            self._revise_members(
                dimension,
                affected_df,
                distinct_member_versions(merged_fact_df, dimension),
            )

    def _revise_members(
        self, dimension: Dimension, affected_df: DataFrame, source_df: DataFrame
    ) -> None:
        """Recompute the affected members, preserving their surrogate keys and deleting those with no source rows."""
        table = I.integration_table_name(dimension)
        join_keys = [dimension.natural_key]
        affected_keys_df = materialize(
            affected_df.select(*join_keys).distinct(), "touched"
        )
        dimension_df = self.before.read(table).filter(
            F.col(dimension.key) != UNKNOWN_KEY
        )
        existing_df = join_on(
            dimension_df.select(*join_keys, dimension.key),
            affected_keys_df,
            join_keys,
            "left_semi",
            match_nulls=True,
        )
        existing_df = materialize(existing_df, "members")
        members_df = deduplicate_members(
            bitmap_filtered_join(
                source_df, affected_keys_df, join_keys, "left_semi", match_nulls=True
            ),
            dimension,
        )
        updated_df = assign_surrogate_keys(
            members_df, existing_df, dimension, next_number(dimension_df, dimension.key)
        )
        replace_rows(
            self.before,
            self.after,
            table,
            existing_df.select(dimension.key),
            updated_df,
        )

    def _rows_with_moved_codes(self) -> DataFrame:
        """Return the unchanged fact rows whose code was added to or removed from the classification dimension."""
        table = I.integration_table_name(S.CLASSIFICATIONS)
        codes_df = union_all(
            A.filter_not_null(snapshot.read(table), A.CODE)
            for snapshot in (self.before, self.after)
        )
        changed_codes_df = materialize(
            codes_df.groupBy(A.CODE).count().filter("count = 1").select(A.CODE), "codes"
        )
        if changed_codes_df.isEmpty():
            return self._kept.limit(0)
        return materialize(
            lookup_join(self._kept, changed_codes_df, [A.CODE], "left_semi"), "moved"
        )


def _update_mart(
    layer: Layer,
    integration: Snapshot,
    merged: A.Landing,
    deletes_df: DataFrame,
    inserts_df: DataFrame,
) -> Snapshot:
    """Apply the deletes and inserts to the mart's fact table, and republish the members that those rows reference."""
    before = layer.current()
    affected_keys_df = materialize(
        M.unpivot_fact_keys(deletes_df.union(inserts_df))
        .select("dimension", "key")
        .distinct(),
        "keys",
    )
    fact_keys_df = (
        M.unpivot_fact_keys(integration.read(I.WIDE_FACT))
        .select("dimension", "key")
        .distinct()
    )
    referenced_keys_df = materialize(
        fact_keys_df.join(affected_keys_df, ["dimension", "key"], "left_semi"), "keys"
    )
    affected_keys = M.split_keys_by_dimension(affected_keys_df)
    referenced_keys = M.split_keys_by_dimension(referenced_keys_df)

    table_changes = {M.MART_FACT: (deletes_df.select(*_ROW_KEY), inserts_df)}
    for dimension in S.DIMENSIONS:
        members_df = prune_dimension(
            integration.read(I.integration_table_name(dimension)),
            referenced_keys[dimension],
            dimension.key,
        )
        table_changes[M.mart_table_name(dimension)] = (
            affected_keys[dimension],
            members_df,
        )
    with layer.replace(built_from=integration) as after:
        update_table = partial(replace_rows, before, after)
        run_concurrently(
            layer.spark,
            *[
                partial(update_table, table, *dfs)
                for table, dfs in table_changes.items()
            ]
        )
        after.write(M.AMOUNT_CHECK, M.reconcile(merged, integration, after))
    return after


def mart_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    integration_dir: str | None = None,
    mart_dir: str | None = None,
) -> DataFrame:
    """Apply the change log to the warehouse and return the mart's members with their fact row counts and totals.

    The log may be cumulative or contain only new changes. The warehouse is loaded first only if it is missing.
    """
    warehouse = Warehouse.at(spark, out_dir, integration_dir, mart_dir)
    warehouse.ensure_mart(data_dir)
    updates_df = COLLABORAZIONE_UPDATES.read(spark, data_dir)
    return M.aggregate_member_usage(
        merge_change_log(warehouse, A.Landing.read(spark, data_dir), updates_df)
    )


def dim_contractor_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert contractors from the change log into the stored dimension, and return the outcome for each member.

    No member is deleted and no key changes. The dimension is built first only if it is missing from ``out_dir``.
    """
    key = S.CONTRACTORS.key
    table = I.integration_table_name(S.CONTRACTORS)
    layer = output_layer(spark, out_dir, table)
    if not layer.is_loaded():
        with layer.replace() as initial:
            initial.write(table, dim_contractor(spark, data_dir))
    before_df = layer.current().read(table)
    upserts_df = A.title_case_names(
        CDC_SOURCE.loadable(
            filter_upserts(COLLABORAZIONE_UPDATES.read(spark, data_dir))
        )
    )
    with layer.replace() as snapshot:
        after_df = snapshot.write(
            table, upsert_dimension(before_df, upserts_df, S.CONTRACTORS)
        )

    identifiers = F.struct(*A.TAX_IDENTIFIERS)
    previous_df = before_df.select(
        key, F.col(key).alias("previous_key"), identifiers.alias("previous_identifiers")
    )
    outcome = (
        F.when(F.isnull("previous_key"), "inserted")
        .when(identifiers == F.col("previous_identifiers"), "unchanged")
        .otherwise("updated")
    )
    return after_df.join(previous_df, key, "left").select(
        key, "previous_key", A.CONTRACTOR, *A.TAX_IDENTIFIERS, outcome.alias("outcome")
    )
