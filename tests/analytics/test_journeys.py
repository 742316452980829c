"""Test reports with no SQL equivalent against reference algorithms on the edge-case shop dataset."""

from collections import Counter
from itertools import groupby, pairwise

import pytest

from shopwright.analytics import queries
from shopwright.analytics.attribution import compute_removal_effects
from shopwright.analytics.traffic import resolve_visitor_identities
from shopwright.functions.times import utc
from shopwright.models.equivalent_sql import CURRENT_EVENTS
from tests.support import algorithms
from tests.support.compare import connect
from tests.support.inspect import multiset, collect_rows

START, WON, LOST = ("start",), ("won",), ("lost",)


def get_event_sequences(source_dir, group_key, *columns):
    """Return `columns` of current events in time order per `group_key`, skipping a null key, time or first column."""
    sql = f"""
        SELECT {group_key}, {", ".join(columns)} FROM ({CURRENT_EVENTS})
        WHERE {group_key} IS NOT NULL AND created_at IS NOT NULL AND {columns[0]} IS NOT NULL ORDER BY 1, created_at, id"""
    with connect(source_dir) as connection:
        events = connection.sql(sql).fetchall()
    return [
        [event[1:] for event in group]
        for _, group in groupby(events, key=lambda event: event[0])
    ]


def test_page_importance(spark, odd_shop):
    paths = [
        [uri.split("?")[0] for (uri,) in session]
        for session in get_event_sequences(odd_shop, "session_id", "uri")
    ]
    transitions = Counter(transition for path in paths for transition in pairwise(path))
    pages = sorted({page for path in paths for page in path})
    result = queries.page_importance(spark, odd_shop).toPandas().set_index("page")
    assert result.score.to_dict() == pytest.approx(
        algorithms.page_rank(pages, transitions), rel=1e-7
    )
    assert Counter(result.moves_in.to_dict()) == Counter(
        target for _, target in transitions.elements()
    )


def test_channel_removal_attribution(spark, odd_shop):
    transitions = Counter()
    for events in get_event_sequences(
        odd_shop, "user_id", "traffic_source", "event_type"
    ):
        journey = [START]
        for traffic_source, event_type in events:
            journey.append(traffic_source)
            if event_type == "purchase":
                transitions.update(pairwise([*journey, WON]))
                journey = [START]
        if len(journey) > 1:
            transitions.update(pairwise([*journey, LOST]))
    baseline_prob = algorithms.conversion_probability(transitions, START, WON)
    channels = {state for state, _ in transitions} - {START}
    effects = {
        channel: 1
        - algorithms.conversion_probability(transitions, START, WON, channel)
        / baseline_prob
        for channel in channels
    }
    conversions_per_effect = sum(
        transitions[channel, WON] for channel in channels
    ) / sum(effects.values())

    result = (
        queries.channel_removal_attribution(spark, odd_shop)
        .toPandas()
        .set_index("traffic_source")
    )
    assert result.removal_effect.to_dict() == pytest.approx(effects)
    assert (
        result.attributed_purchases / conversions_per_effect
    ).to_dict() == pytest.approx(effects)


def test_attribution_is_zero_without_purchases(source):
    visit = {
        "id": 1,
        "user_id": 1,
        "created_at": utc("2025-03-01"),
        "traffic_source": "Email",
    }
    assert collect_rows(
        compute_removal_effects(source("web_events", [visit]))
    ) == multiset(("Email", 0.0, 0.0))


def test_links_sessions_transitively_by_user_id_and_ip_address(source):
    identifiers = [
        *(
            ("c", 1, "x"),
            ("b", None, "x"),
            ("b", 2, "y"),
            ("a", None, "y"),
            ("d", 2, None),
            ("d", 3, None),
        ),
        *(
            ("e", None, "1"),
            ("f", None, None),
            ("g", None, None),
            ("h", 9, None),
            (None, 9, "x"),
        ),
    ]
    events = [
        {
            "id": event_id,
            "session_id": session_id,
            "user_id": user_id,
            "ip_address": ip_address,
        }
        for event_id, (session_id, user_id, ip_address) in enumerate(identifiers)
    ]
    assert collect_rows(
        resolve_visitor_identities(source("web_events", events))
    ) == multiset(
        *((session_id, "a", 4, 3) for session_id in "abcd"),
        *((session_id, session_id, 1, 0) for session_id in "efg"),
        ("h", "h", 1, 1),
    )


def test_visitor_groups_match_connected_components_on_sample_data(spark, data_root):
    source_dir = str(data_root / "sf0.001")
    with connect(source_dir) as connection:
        events = connection.sql(
            f"SELECT session_id, user_id, ip_address FROM ({CURRENT_EVENTS})"
        ).fetchall()
    edges = [
        ((session_id,), node)
        for session_id, *identifiers in events
        for node in [(session_id,), *identifiers]
        if session_id and node
    ]
    expected = []
    for component in algorithms.components(edges):
        session_ids = [node[0] for node in component if isinstance(node, tuple)]
        user_count = sum(isinstance(node, int) for node in component)
        expected += [
            (session_id, min(session_ids), len(session_ids), user_count)
            for session_id in session_ids
        ]
    assert collect_rows(queries.visitor_identity_groups(spark, source_dir)) == multiset(
        *expected
    )
