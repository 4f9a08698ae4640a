import pytest
from py4j.protocol import Py4JJavaError

from eventwarden.operators import catalog, conformance, trust
from eventwarden.plans import staging
from eventwarden.sources.shards import scan_events
from tests.building import SCHEMAS, param_entry, event, create_df, write_tables
from tests.comparing import row_multiset, column, collect_per_event


def catalog_row(name, deprecated=False, replaced_by=None):
    defaults = {"category": "any", "priority": "P0", "platforms": "iOS|Android"}
    return {
        "event_name": name,
        "deprecated": deprecated,
        "replaced_by": replaced_by,
        **defaults,
    }


def param_definition(name, key, value_type="string", required=False, **constraints):
    return dict(
        event_name=name,
        param=key,
        value_type=value_type,
        required=required,
        **constraints,
    )


CATALOG = [
    catalog_row("consent_granted"),
    catalog_row("claim_submitted"),
    catalog_row("submit_claim", deprecated=True, replaced_by="claim_submitted"),
    catalog_row("oldest_name", deprecated=True, replaced_by="submit_claim"),
]


def test_global_param_definitions_apply_only_to_custom_events_without_overrides(spark):
    definitions = [
        param_definition(None, "session_id", required=True),
        param_definition("os_update", "session_id"),
    ]
    rows = [event(name) for name in ("unlisted", "os_update", "screen_view", None)]
    missing_df = conformance.missing_required_params(
        create_df(spark, rows), create_df(spark, definitions, "param_dictionary")
    )
    assert column(missing_df, "event_name") == ["unlisted"]


def test_value_constraints_apply_only_to_declared_type(spark):
    definitions = [param_definition("x", "amount", "float", min_value=0, max_value=10)]
    dictionary_df = create_df(spark, definitions, "param_dictionary")
    values = [0.0, 10.0, -0.1, 10.1, float("nan"), -5, "many", None]
    events_df = create_df(
        spark, [event("x", entries=[param_entry("amount", value) for value in values])]
    )
    value_violations_df = conformance.param_value_violations(events_df, dictionary_df)
    type_violations_df = conformance.param_type_violations(events_df, dictionary_df)
    assert row_multiset(value_violations_df, "problem") == {
        ("below_min",): 1,
        ("above_max",): 1,
        ("not_a_number",): 1,
    }
    assert set(row_multiset(type_violations_df, "found_type", "entries")) == {
        ("integer", 1),
        ("string", 1),
    }


def test_parity_compares_keys_first_and_then_enumerated_values(spark):
    dictionary_df = create_df(
        spark, [param_definition("x", "mode", allowed=["a", "b"])], "param_dictionary"
    )
    rows = [
        event("x", on="IOS", mode="a", id="1", extra="yes"),
        event("x", on="ANDROID", entries=[param_entry("mode", "a")], mode="c", id="2"),
        event("one_platform", on="IOS", extra="yes"),
    ]
    assert set(
        row_multiset(
            conformance.param_platform_parity(create_df(spark, rows), dictionary_df)
        )
    ) == {
        ("x", "extra", None, "IOS", 1),
        ("x", "mode", "c", "ANDROID", 1),
    }


def test_new_param_key_overrides_deprecated_key_regardless_of_value(spark):
    rows = [
        event("x", entries=[param_entry("uid", "a"), None], uid="b", other=1),
        event("x", txn="old", transaction_id=None),
    ]
    migrated_df = catalog.migrate_param_keys(create_df(spark, rows))
    keys = collect_per_event(
        migrated_df.selectExpr("event_id", "event_params.key"), rows, "key"
    )
    assert keys == [["user_id", None, "user_id", "other"], ["transaction_id"]]


def test_param_key_migration_is_idempotent(spark, unruly):
    migrated_df = catalog.migrate_param_keys(scan_events(spark, unruly))
    assert catalog.migrate_param_keys(migrated_df).exceptAll(migrated_df).isEmpty()


def test_migration_preserves_schema_and_partitions_by_shard_date(
    spark, tmp_path, output
):
    source = write_tables(
        tmp_path, app_events=[event("oldest_name")], event_catalog=CATALOG
    )
    staging.migrate_taxonomy(spark, source, output=output)
    stored_df = spark.read.parquet(f"{output}/migrated_events")
    assert set(scan_events(spark, source).dtypes) <= set(stored_df.dtypes)
    assert "/shard_date=2026-03-15/" in stored_df.inputFiles()[0]
    assert column(stored_df, "event_name") == ["submit_claim"]


def test_each_event_gets_the_first_verdict_that_applies(spark):
    cases = [
        (event("claim_submitted", -1, claim_id="c"), "no_consent"),
        (event("consent_granted", 0, environment="debug"), "non_production"),
        (event("consent_granted", device=None), "trusted"),
        (
            event("claim_submitted", 1, claim_id="c", environment="staging"),
            "non_production",
        ),
        (event("submit_claim", 2, claim_id="c"), "trusted"),
        (event("claim_submitted", 3, claim_id="c"), "duplicate"),
        (event("claim_submitted", 3, claim_id=""), "missing_key"),
        (event("oldest_name", 4, environment="debug"), "unapproved"),
        (event(None, 4), "unapproved"),
        (event("os_update", 4), "trusted"),
    ]
    rows, expected_verdicts = map(list, zip(*cases, strict=True))
    events_df = create_df(spark, rows + rows)
    catalog_df = create_df(spark, CATALOG, "event_catalog")
    rejected_df = trust.find_rejections(
        trust.select_validation_columns(events_df, catalog_df)
    )
    classified_df = trust.classify_events(events_df, catalog_df, rejected_df, parts=3)
    assert collect_per_event(classified_df, rows, "verdict") == expected_verdicts


def test_trusted_and_quarantined_events_are_stored_separately_without_duplicates(
    spark, tmp_path, output
):
    rows = [event("consent_granted", note="kept"), event("unlisted")]
    source = write_tables(tmp_path, app_events=rows, event_catalog=CATALOG)
    for _ in range(2):
        staging.trusted_events(spark, source, output=output)
    raw_df = scan_events(spark, source)
    trusted_df = spark.read.parquet(f"{output}/trusted_events/route=accepted")
    quarantined_df = spark.read.parquet(f"{output}/trusted_events/route=quarantine")
    assert row_multiset(trusted_df, *raw_df.columns) == row_multiset(
        raw_df.filter("event_name = 'consent_granted'")
    )
    assert column(quarantined_df, "verdict") == ["unapproved"]


def test_loads_catalog_from_csv_and_validates_header(spark, tmp_path):
    source = write_tables(tmp_path, app_events=[event("logout"), event("Logout")])
    header = ",".join(SCHEMAS["event_catalog"])
    row = 'logout,a,P1,iOS|,"Tap, ""bye""",,v4,FALSE,'
    csv_path = tmp_path / "catalog.csv"
    csv_path.write_text(f"{header}\n{row}\n")
    enriched_df = staging.enrich_with_catalog(spark, source, catalog_csv=str(csv_path))
    assert set(
        row_multiset(
            enriched_df, "in_catalog", "platforms", "added_version", "deprecated"
        )
    ) == {
        (True, ("iOS", ""), "v4", False),
        (False, None, None, None),
    }

    csv_path.write_text(f"{header.replace('category', 'kind')}\n{row}\n")
    with pytest.raises(Py4JJavaError, match="header"):
        staging.enrich_with_catalog(spark, source, catalog_csv=str(csv_path)).collect()
