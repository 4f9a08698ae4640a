"""Input table definitions and their declared schemas.

A source directory stores each table as ``<name>.parquet``, either a single file or a directory of
files. The event export may be partitioned by ``shard_date``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from eventwarden.sources.filesystem import join_path


class SchemaError(ValueError):
    """Raised when a required column is missing from a stored table or has the wrong type."""


@dataclass(frozen=True)
class Table:
    """An input table, defined by its name in the source directory and its DDL schema."""

    name: str
    schema: str

    def path(self, source: str) -> str:
        """Return the table's path in a source directory."""
        return join_path(source, f"{self.name}.parquet")

    def read(self, spark: SparkSession, source: str) -> DataFrame:
        """Read the table with its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(source))

    def read_checked(
        self, spark: SparkSession, source: str, *partition: str
    ) -> DataFrame:
        """Read the table, raising ``SchemaError`` on a missing field or a type mismatch.

        Spark fills a missing column with nulls, which would be mistaken for missing identifiers.
        The schema is inferred from one file, taken from the ``partition`` directory if given.
        Validation is skipped for a table with no files.
        """
        df = self.read(spark, source)
        path = self.path(source)
        try:
            reader = spark.read.option("basePath", path) if partition else spark.read
            fields = set(
                _describe_leaf_fields(
                    reader.parquet(join_path(path, *partition)).schema
                )
            )
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return df
        missing_fields = [
            leaf for leaf in _describe_leaf_fields(df.schema) if leaf not in fields
        ]
        if missing_fields:
            raise SchemaError(f"{path} lacks {', '.join(missing_fields)}")
        return df

    def read_csv(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a manually maintained CSV copy, failing on a header mismatch or malformed row."""
        return spark.read.csv(
            path,
            schema=self.schema,
            header=True,
            enforceSchema=False,
            multiLine=True,
            escape='"',
            mode="FAILFAST",
        )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def _describe_leaf_fields(
    data_type: DataType, path: tuple[str, ...] = ()
) -> Iterator[str]:
    """Describe every innermost field, as in ``app_info.version string``."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _describe_leaf_fields(field.dataType, (*path, field.name))
    elif isinstance(data_type, ArrayType):
        yield from _describe_leaf_fields(data_type.elementType, path)
    else:
        yield f"{'.'.join(path)} {data_type.simpleString()}"


APP_EVENTS = Table(
    "app_events",
    """
    event_id bigint, event_name string, event_timestamp bigint, user_pseudo_id string,
    platform string, app_info struct<version: string>, device struct<operating_system: string>,
    event_params array<struct<
        key: string,
        value: struct<string_value: string, int_value: bigint, double_value: double>
    >>,
    shard_date date
    """,
)

HELP_EVENTS = Table("help_events", APP_EVENTS.schema)

SEARCH_LOG = Table(
    "search_log",
    "search_id bigint, user_pseudo_id string, searched_micros bigint, query string",
)

TRACKER_CALLS = Table(
    "tracker_calls",
    """
    call_id bigint, event_name string, called_micros bigint, user_pseudo_id string,
    analytics_consent boolean, environment string, page_name string, user_id string,
    claim_id string, claim_type string, has_documents boolean, transaction_id string,
    amount double, currency string, payment_method string
    """,
)

BACKEND_PAYMENTS = Table(
    "backend_payments",
    """
    transaction_id string, status string, amount decimal(18,2), currency string,
    confirmed_micros bigint
    """,
)

BACKEND_CLAIMS = Table(
    "backend_claims", "claim_id string, status string, confirmed_micros bigint"
)

CRM_USERS = Table("crm_users", "user_id string, segment string, created_date date")

CRM_CONTACTS = Table(
    "crm_contacts",
    """
    contact_id bigint, user_id string, given_name string, family_name string, street string,
    town string
    """,
)

EVENT_CATALOG = Table(
    "event_catalog",
    """
    event_name string, category string, priority string, platforms string, trigger_text string,
    owner_team string, added_version string, deprecated boolean, replaced_by string
    """,
)

PARAM_DICTIONARY = Table(
    "param_dictionary",
    """
    event_name string, param string, value_type string, required boolean, allowed array<string>,
    min_value bigint, max_value bigint
    """,
)

AUDIT_FINDINGS = Table(
    "audit_findings",
    """
    finding_id bigint, event_name string, platform string, issue_type string, severity string,
    description string, owner_team string, status string, fix_version string
    """,
)

APP_RELEASES = Table("app_releases", "app_version string, rollout_micros bigint")
