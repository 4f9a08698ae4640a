"""Tests for PII detection. All names, addresses, emails and numbers are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventwarden.operators import free_text, pii
from eventwarden.operators.dictionary import param_entries
from eventwarden.plans import privacy
from eventwarden.sources.tables import CRM_CONTACTS, HELP_EVENTS
from tests.building import event, create_df
from tests.comparing import row_multiset


def scan_values(spark, scanner, values, *other_events):
    """Return the PII kinds detected for each value, using a separate parameter key per value."""
    rows = [event("x", **{f"key_{index}": value}) for index, value in enumerate(values)]
    findings = row_multiset(
        scanner(create_df(spark, [*rows, *other_events])), "param", "kind"
    )
    return {
        value: {kind for key, kind in findings if key == f"key_{index}"}
        for index, value in enumerate(values)
    }


def test_detects_emails_and_phone_numbers(spark):
    expected = {
        "write to a@mail.example or ring +999 12-345": {"email", "phone"},
        "x" * 30_000 + " a@b.co": {"email"},
        "a@b.c": set(),
        "7 tiles @ the.back": set(),
        "+9991234": set(),
        "+999  12345678": set(),
    }
    assert scan_values(spark, pii.pii_in_params, expected) == expected


def test_denied_keys_match_case_insensitively_unless_value_is_empty(spark):
    findings = pii.pii_in_params(
        create_df(spark, [event("x", Email="none", phone="", query=5)])
    )
    assert row_multiset(findings, "param", "kind") == {("Email", "denied_key"): 1}


def test_detects_names_and_addresses_by_pattern(spark):
    expected = {
        "my neighbour Ísolde Vantreek saw it": {"person_name"},
        "ask Dr. O'Quill": {"person_name"},
        "parked at 12 Old Quarrow Lane, Fenwold": {"postal_address"},
        "au 3 rue des Lilas Bleus": {"postal_address"},
        "Jo Vantreek, Farnholzstraße 7a": {"person_name", "postal_address"},
        "  at app.Wallet.run(line 4)\n" * 1000 + "for Jo Vantreek": {"person_name"},
        "  at app.Wallet.run(line 4)\n" * 1000: set(),
        "Isolde\nVantreek": {"person_name"},
        "Isolde+Vantreek": {"person_name"},
        "Isolde_Vantreek.pdf": {"person_name"},
        "ISOLDE VANTREEK": {"person_name"},
        "Vantreek, Isolde": {"person_name"},
        "Isolde de la Vantreek": {"person_name"},
        "Isolde Page": {"person_name"},
        "Page, Isolde": {"person_name"},
        "VIA QUARROW 92\nFENWOLD": {"postal_address"},
        "help://find?q=knee&page=1": {"search_text"},
        "Water Damage": set(),
        "Home Page": set(),
        "10 Street": set(),
        "Internal Server Error": set(),
        "Socket closed by peer": set(),
        "20 tiles came off": set(),
    }
    assert scan_values(spark, free_text.pii_in_free_text, expected) == expected


def test_known_pii_from_other_events_matches_case_insensitively(spark):
    known_pii_event = event(
        "y", full_name="Jo Anne Vantreek", search_query="knee scan refund"
    )
    expected = {
        "call anne vantreek back": {"person_name"},
        "KNEE  scan refund?": {"search_text"},
        "vantreek,anne": {"person_name"},
        "scan refund": set(),
    }
    assert (
        scan_values(spark, free_text.pii_in_free_text, expected, known_pii_event)
        == expected
    )


def test_text_matching_query_length_is_flagged_as_search_text(spark):
    rows = [
        event(
            "search_performed",
            query_length=9,
            label="lost keys",
            environment="nine_long",
        )
    ]
    findings = free_text.pii_in_free_text(create_df(spark, rows + rows))
    assert row_multiset(findings, "param", "kind", "entries", "distinct_values") == {
        ("label", "search_text", 2, 1): 1
    }


def test_only_free_text_key_is_reported_in_sample_data(spark, samples):
    findings = privacy.pii_in_free_text(spark, str(samples / "sf0.01"))
    assert set(row_multiset(findings, "param", "kind")) == {
        ("note", "person_name"),
        ("note", "postal_address"),
    }
    string_columns = [
        name for name, data_type in findings.dtypes if data_type == "string"
    ]
    assert string_columns == ["event_name", "param", "kind"]


def test_detects_single_word_search_by_length_or_known_query(spark):
    rows = [
        event("search_performed", query_length=8, label="diabetes"),
        event("search_performed", query_length=6, search_query="asthma"),
        event("x", detail="Asthma", context="rain"),
    ]
    findings = free_text.pii_in_free_text(create_df(spark, rows))
    assert set(row_multiset(findings, "param", "kind")) == {
        ("label", "search_text"),
        ("detail", "search_text"),
    }


def test_text_shared_by_many_devices_is_ignored_unless_known_name(spark):
    rows = [
        event(
            "x",
            device=f"d{i}",
            title="Hill Walking",
            by="Jo Vantreek",
            note="solar panel",
        )
        for i in range(30)
    ]
    rows += [
        event("x", shouted="SOLAR ROOF", query="hill walking", full_name="Jo Vantreek")
    ]
    findings = free_text.pii_in_free_text(create_df(spark, rows))
    assert row_multiset(findings, "param", "kind", "entries") == {
        ("by", "person_name", 30): 1
    }


def test_raw_values_are_not_written_to_checkpoints(spark):
    def list_checkpoint_files():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*"))

    existing_files = list_checkpoint_files()
    free_text.pii_in_free_text(
        create_df(spark, [event("x", note="Isolde Vantreek, 3 Quarrow Lane")])
    )
    content = str(
        [
            pq.read_table(path).to_pylist()
            for path in list_checkpoint_files() - existing_files
        ]
    ).lower()
    assert "note" in content
    assert not any(word in content for word in ("isolde", "vantreek", "quarrow"))


def test_detects_customer_names_in_help_events_without_crm_lookup(spark, samples):
    events, contacts = (
        table.read(spark, samples / "sf0.1") for table in (HELP_EVENTS, CRM_CONTACTS)
    )
    findings = free_text.suspect_values(events, salt="test").filter(
        "kind = 'person_name'"
    )
    digest = F.xxhash64(F.lit("test"), "string_value").alias("digest")
    values = (
        param_entries(events, "event_name")
        .filter("param = 'label'")
        .select("*", digest)
    )
    values = values.distinct().join(findings, ["event_name", "param", "digest"], "left")
    names = contacts.select(
        F.concat("given_name", F.lit(" "), "family_name").alias("string_value")
    )
    customer_kind_counts = row_multiset(
        values.join(names, "string_value", "left_semi"), "kind"
    )
    assert (
        customer_kind_counts["person_name",] > 0.95 * customer_kind_counts.total() > 50
    )
    assert set(
        row_multiset(values.filter("event_name = 'help_article_viewed'"), "kind")
    ) == {(None,)}
