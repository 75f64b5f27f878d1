"""Pure Python reference implementations for results that have no SQL reference query."""

import itertools
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from statistics import fmean
from types import SimpleNamespace

from clickledger.schema import EVENT_COLUMNS, SHOP_TYPES
from tests.comparing import sql_rows

_TIME_FORMAT = "%Y-%m-%d %H:%M:%S UTC"


def load_events(data_dir: str) -> list[SimpleNamespace]:
    """Load the event log, with `time` parsed as a datetime, or None if invalid."""
    rows = sql_rows(data_dir, "SELECT * FROM shop_events")
    return [
        SimpleNamespace(
            **dict(zip(EVENT_COLUMNS, row, strict=True)), time=_time(row[0])
        )
        for row in rows
    ]


def _time(text: str | None) -> datetime | None:
    try:
        parsed = datetime.strptime(text or "", _TIME_FORMAT).replace(tzinfo=UTC)
    except ValueError:
        return None
    return parsed if parsed.strftime(_TIME_FORMAT) == text else None


def group_by(
    items: Iterable, key: Callable, value: Callable = lambda item: item
) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(value(item))
    return groups


def components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    component_by_node: dict[int, set[int]] = {}
    for a, b in edges:
        component = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(component, component))
    return {node: min(component) for node, component in component_by_node.items()}


def _sessions(events: Iterable, value: Callable) -> list[list]:
    """Return a sorted list of values for each session."""
    grouped = group_by(
        (e for e in events if e.user_session), lambda e: e.user_session, value
    )
    return [sorted(values) for values in grouped.values()]


def visitors(events: list) -> list[tuple]:
    identified_events = [e for e in events if e.user_id is not None]
    edges = {(e.user_id, e.user_id) for e in identified_events}
    for users in _sessions(identified_events, lambda e: e.user_id):
        edges.update(itertools.pairwise(users))
    roots = components(edges)
    sizes = Counter(roots.values())
    return [(user, root, sizes[root]) for user, root in roots.items()]


def browse_rank(events: list) -> list[tuple]:
    views = [
        e
        for e in events
        if e.event_type == "view" and e.time and e.product_id is not None
    ]
    paths = [
        [p for _, p in path]
        for path in _sessions(views, lambda e: (e.time, e.product_id))
    ]
    edges = [(a, b) for path in paths for a, b in itertools.pairwise(path) if a != b]
    out_degree = Counter(a for a, _ in edges)
    in_degree = Counter(b for _, b in edges)
    products = set(itertools.chain(*paths))
    scores = dict.fromkeys(products, 1 / len(products))
    for _ in range(20):
        dangling_mass = sum(
            score for product, score in scores.items() if not out_degree[product]
        )
        incoming = dict.fromkeys(products, dangling_mass / len(products))
        for a, b in edges:
            incoming[b] += scores[a] / out_degree[a]
        scores = {
            product: 0.15 / len(products) + 0.85 * mass
            for product, mass in incoming.items()
        }
    return [(product, in_degree[product], score) for product, score in scores.items()]


def purchase_chances(events: list) -> list[tuple]:
    shop_events = [e for e in events if e.event_type in SHOP_TYPES]
    valid = [e for e in shop_events if e.time and e.category_id is not None]
    transitions = defaultdict(list)
    for path in _sessions(
        valid, lambda e: (e.time, SHOP_TYPES.index(e.event_type), e.category_id)
    ):
        states = [(SHOP_TYPES[stage], category) for _, stage, category in path] + [
            ("left", 0)
        ]
        for state, next_state in itertools.pairwise(states):
            if state[0] != "purchase":
                transitions[state].append(next_state)
    probabilities = {}
    for _ in range(20):
        probabilities = {
            state: fmean(
                1 if s[0] == "purchase" else probabilities.get(s, 0)
                for s in next_states
            )
            for state, next_states in transitions.items()
        }
    return [
        (*state, len(transitions[state]), prob) for state, prob in probabilities.items()
    ]


def frequent_sets(events: list) -> list[tuple]:
    valid = [
        e
        for e in events
        if e.event_type in ("cart", "purchase") and e.product_id is not None
    ]
    baskets = [set(products) for products in _sessions(valid, lambda e: e.product_id)]
    min_support = max(3, len(baskets) / 5000)

    def extend_itemset(itemset: list[int], matches: list[set]) -> Iterable[tuple]:
        if len(itemset) > 1:
            yield itemset, len(itemset), len(matches)
        for product, count in Counter(itertools.chain(*matches)).items():
            if count >= min_support and (not itemset or product > itemset[-1]):
                yield from extend_itemset(
                    [*itemset, product], [b for b in matches if product in b]
                )

    return list(extend_itemset([], baskets))
