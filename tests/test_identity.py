from collections import defaultdict
from random import Random

from eventwarden.operators.identity import connected_components, identity_stitching
from tests.building import event, create_df
from tests.comparing import row_multiset, collect_by_key


def test_connected_components_match_set_union_reference(spark):
    rng = Random(3)
    chain = [(node, node + 1) for node in range(2000)]
    star = [(5000, 5000 + leaf) for leaf in range(1, 300)]
    random_edges = [tuple(rng.sample(range(10_000, 10_600), 2)) for _ in range(330)]
    edges = chain + star + random_edges + star

    expected = {}
    for src, dst in edges:
        merged = expected.get(src, {src}) | expected.get(dst, {dst})
        expected.update(dict.fromkeys(merged, merged))

    actual = defaultdict(set)
    components = connected_components(
        spark.createDataFrame(edges, "one bigint, other bigint")
    )
    for node, component_id in collect_by_key(components, "node", "leader").items():
        actual[component_id].add(node)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, expected.values())
    )


def test_only_crm_accounts_link_devices(spark):
    device_user_pairs = [
        ("b", "u1"),
        ("c", "u1"),
        ("c", "u2"),
        ("a", "u2"),
        ("d", "anonymous"),
    ]
    device_user_pairs += [
        ("e", "anonymous"),
        ("e", "a"),
        ("u1", None),
        ("", "u1"),
        ("d", ""),
        ("b", ""),
    ]
    events = create_df(
        spark,
        [event("x", device=device, user_id=user) for device, user in device_user_pairs],
    )
    crm_rows = [{"user_id": user} for user in ("u1", "u1", "u2", "a", "")]
    accounts = create_df(spark, crm_rows, "crm_users")
    assert set(row_multiset(identity_stitching(events, accounts))) == {
        *((device, "a", 3, 2) for device in "abc"),
        ("d", "d", 1, 0),
        ("e", "e", 1, 1),
        ("u1", "u1", 1, 0),
    }
