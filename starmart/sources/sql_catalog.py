"""Expose stored layers as SQL views."""

from starmart.sources.layers import Snapshot


def register_views(snapshot: Snapshot) -> None:
    """Register each table in a snapshot as a temporary view with the same name."""
    for table in snapshot.schemas:
        snapshot.read(table).createOrReplaceTempView(table)


def register_schema(snapshot: Snapshot, schema: str) -> None:
    """Register each table in a snapshot as a view in a catalog schema, e.g. ``dwh.fact_incarichi``.

    The views stay pinned to this snapshot until a later one is registered under the same schema.
    """
    snapshot.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)}")
    for table in snapshot.schemas:
        path_glob = f"{snapshot.layer_path}/{{{','.join(snapshot.locations(table))}}}"
        view = f"{_quote_identifier(schema)}.{_quote_identifier(table)}"
        source = f"parquet.{_quote_identifier(path_glob)}"
        snapshot.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {source}")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
