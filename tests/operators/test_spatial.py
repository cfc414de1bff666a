"""Test graph and distance operators against brute-force reference implementations."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from gustline.operators.components import with_component
from tests.support.tables import create_df


def generate_positions(seed, n, spread):
    """Generate random coordinates near the North Pole, the antimeridian and the origin."""
    rng = np.random.default_rng(seed)
    centres = np.array([(90 - spread, 0), (-17, 180), (0, 0)])[np.arange(n) % 3]
    lat, lon = (centres + rng.uniform(-spread, spread, (n, 2))).T
    return np.column_stack([lat, (lon + 180) % 360 - 180])


def create_sites_df(spark, positions):
    rows = [(site_id, *position) for site_id, position in enumerate(positions.tolist())]
    return create_df(spark, "site_id bigint, lat double, lon double", rows)


def expected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return set(map(frozenset, components.values()))


def group_by_label(labelled_df):
    groups = defaultdict(set)
    for node, label in labelled_df.collect():
        groups[label].add(node)
    return set(map(frozenset, groups.values()))


def test_connected_components_of_random_chain_star_and_isolated_nodes(as_if_large):
    nodes = Random(1).sample(range(-5_000, 5_000), 700)
    chain, star = nodes[:400], nodes[400:650]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)] * 2
    labelled_df = with_component(
        create_df(as_if_large, "node bigint", zip(nodes)),
        create_df(as_if_large, "a bigint, b bigint", edges),
    )
    assert group_by_label(
        labelled_df.select("node", "component")
    ) == expected_components(nodes, edges)
