"""Check whether professional titles can safely be stripped from legal names, as they are from manager names.

The contractor dimension treats ``Avv. Anna Blu`` and ``Anna Blu`` as distinct, since they may be different people
with the same name. Their tax identifiers can resolve the ambiguity.
"""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import strip_prefix
from starmart.operators.joins import lookup_join
from starmart.plans import assignments as A
from starmart.plans.contractors.entities import build_contractor_records
from starmart.plans.managers.cleansing import TITLES
from starmart.sources.scratch import materialize


def contractor_title_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each legal name that would merge with another if a leading title were stripped, with a ``verdict``.

    The verdict is ``conflicting`` if names sharing an ``untitled_name`` have different normalized values for either
    identifier, ``confirmed`` if they all have the same value for one, and ``unconfirmed`` otherwise. Groups whose
    names differ only in leading or trailing spaces are excluded.
    """
    # Comparing min and max detects multiple values without a distinct count.
    id_ranges = [
        F.struct(F.min(tax_id).alias("low"), F.max(tax_id).alias("high")).alias(tax_id)
        for tax_id in A.TAX_IDENTIFIERS
    ]
    names = (
        build_contractor_records(spark, data_dir)
        .groupBy(A.CONTRACTOR)
        .agg(*A.spend_rollup_aggregates(), *id_ranges)
    )
    trimmed_name = F.trim(A.CONTRACTOR)
    names = materialize(
        names.withColumn("untitled_name", strip_prefix(trimmed_name, TITLES)), "names"
    )
    conflict_checks = [
        F.min(f"{tax_id}.low") != F.max(f"{tax_id}.high")
        for tax_id in A.TAX_IDENTIFIERS
    ]
    completeness_checks = [
        F.count(f"{tax_id}.low") == F.count("*") for tax_id in A.TAX_IDENTIFIERS
    ]
    verdict = (
        F.when(reduce(operator.or_, conflict_checks), "conflicting")
        .when(reduce(operator.or_, completeness_checks), "confirmed")
        .otherwise("unconfirmed")
    )
    has_title_variants = F.min(trimmed_name) < F.max(trimmed_name)
    name_groups = names.groupBy("untitled_name").agg(
        verdict.alias("verdict"), has_title_variants.alias("titled")
    )
    merge_candidates = lookup_join(
        names, name_groups.filter("titled"), ["untitled_name"], "inner"
    )
    return merge_candidates.select(
        A.CONTRACTOR, "untitled_name", "assignments", A.AMOUNT, "verdict"
    )
