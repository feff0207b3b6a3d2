"""Slow but simple single-machine reference implementations for verifying the Spark operators.

Graphs are adjacency dicts of the form ``{vertex: {neighbour: edge_weight}}``.
"""

import json
from collections import Counter, defaultdict
from itertools import combinations
from typing import NamedTuple

import pyarrow.parquet as pq


class Post(NamedTuple):
    post_id: int | None
    user_id: int | None
    typed: tuple[str, ...]
    row: dict

    @property
    def tags(self):
        return {text.lower() for text in self.typed}


class Topic(NamedTuple):
    graph: dict
    steps: list
    before: dict


def read(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parse_post(row):
    hashtags = (row.get("entities") or {}).get("hashtags") or []
    raw_tags = tuple(
        tag["text"] for tag in hashtags if tag and tag.get("text") is not None
    )
    return Post(row.get("id"), (row.get("user") or {}).get("id"), raw_tags, row)


def read_posts(data_dir, name="posts"):
    return [parse_post(row) for row in read(data_dir, name)]


def read_objects(data_dir):
    """Yield ``(dataset, record)`` for each line that parses as a JSON object."""
    for row in read(data_dir, "post_lines"):
        try:
            record = json.loads(row["line"])
        except ValueError:
            continue
        if isinstance(record, dict):
            yield row["dataset"], record


def read_captured_posts(data_dir):
    """Return posts grouped by dataset, skipping those with an id of the wrong type."""
    posts = defaultdict(list)
    for dataset, record in read_objects(data_dir):
        post = parse_post(record)
        if all(value is None or type(value) is int for value in post[:2]):
            posts[dataset].append(post)
    return posts


def read_stored_graph(data_dir, include_isolated=False):
    edges = [(row["src"], row["dst"]) for row in read(data_dir, "stored_edges")]
    graph = graph_of(
        (src, dst) for src, dst in edges if None not in (src, dst) and src != dst
    )
    vertex_rows = read(data_dir, "stored_vertices") if include_isolated else []
    return {row["id"]: {} for row in vertex_rows} | graph


def read_watchlists(data_dir):
    watchlists = defaultdict(set)
    for row in read(data_dir, "watchlists"):
        if row["tag"] is not None:
            watchlists[row["list_id"]].add(row["tag"].lower())
    return watchlists


def graph_of(edges, weights=None):
    graph = defaultdict(dict)
    for src, dst in edges:
        graph[src][dst] = graph[dst][src] = weights[src, dst] if weights else 1
    return dict(graph)


def tag_graph(posts):
    return graph_of(pair for post in posts for pair in combinations(post.tags, 2))


def weighted_tag_graph(posts):
    tag_lists = (
        sorted(text.lower() for text in raw_tags)
        for raw_tags in {post.typed for post in posts}
    )
    weights = Counter(
        (a, b) for tags in tag_lists for a, b in combinations(tags, 2) if a != b
    )
    return graph_of(weights, weights)


def ids_by_tag(posts, field):
    """Map each tag to its distinct non-null values of ``field`` (``post_id`` or ``user_id``)."""
    ids = defaultdict(set)
    for post in posts:
        for tag in post.tags:
            ids[tag] |= {getattr(post, field)} - {None}
    return dict(ids)


def sorted_edges(graph):
    return sorted((src, dst) for src in graph for dst in graph[src] if src < dst)


def degrees(graph):
    return {vertex: sum(neighbours.values()) for vertex, neighbours in graph.items()}


def size(graph):
    return sum(degrees(graph).values()) // 2


def density(graph):
    return size(graph) / len(graph)


def induced_subgraph(graph, vertices):
    vertices = set(vertices)
    return {
        v: {u: w for u, w in graph.get(v, {}).items() if u in vertices}
        for v in vertices
    }


def drop_isolated(graph):
    return {vertex: neighbours for vertex, neighbours in graph.items() if neighbours}


def peeled_states(graph, threshold_fn):
    """Repeatedly remove vertices of degree <= ``threshold_fn(state)`` and return each state."""
    states = [drop_isolated(graph)]
    while True:
        threshold = threshold_fn(states[-1])
        remaining = [
            vertex
            for vertex, degree in degrees(states[-1]).items()
            if degree > threshold
        ]
        if not remaining:
            return states
        states.append(induced_subgraph(states[-1], remaining))


def batch_states(graph, epsilon=0.1):
    return peeled_states(graph, lambda state: (2 * (1 + epsilon)) * density(state))


def min_degree_states(graph):
    return peeled_states(graph, lambda state: min(degrees(state).values()))


def best_state(states):
    """Return the best state's 1-based index and graph, dropping isolated vertices unless last."""
    best = 0
    for index, state in enumerate(states):
        if density(state) >= density(drop_isolated(states[best])):
            best = index
    return best + 1, (
        states[best] if best == len(states) - 1 else drop_isolated(states[best])
    )


def cap_graph(graph, max_nodes=15):
    """Return the trimmed graph and a ``(state, n_removed)`` pair for each trimming step."""
    steps = []
    while max_nodes is not None and len(graph) > max_nodes:
        min_degree = min(degrees(graph).values())
        remaining = [
            vertex for vertex, degree in degrees(graph).items() if degree > min_degree
        ]
        if len(remaining) < max(max_nodes - 1, 1):
            return graph, [*steps, (graph, 0)]
        steps.append((graph, len(graph) - len(remaining)))
        graph = induced_subgraph(graph, remaining)
    return graph, steps


def cap_last_states(graph, max_nodes):
    """Return ``(vertex, step, n, degree, kept)`` for each vertex's last trimming state."""
    trimmed_graph, steps = cap_graph(graph, max_nodes)
    states = [*(state for state, n_removed in steps if n_removed), trimmed_graph]
    latest_by_vertex = {
        vertex: (vertex, step, len(state), degree, state is trimmed_graph)
        for step, state in enumerate(states, 1)
        for vertex, degree in degrees(state).items()
    }
    return list(latest_by_vertex.values())


def step_sizes(state, n_removed):
    return len(state), size(state), len(state) - len(drop_isolated(state)), n_removed


def extract_topic(graph, epsilon=0.1, max_nodes=15):
    states = batch_states(graph, epsilon)
    topic, cap_steps = cap_graph(best_state(states)[1], max_nodes)
    peel_steps = [
        ("peel", *step_sizes(state, len(state) - len(next_state)))
        for state, next_state in zip(states, [*states[1:], states[-1]])
        if len(state) > 1
    ]
    return Topic(
        topic, peel_steps + [("cap", *step_sizes(*step)) for step in cap_steps], graph
    )


def mine(graph, topics=4, epsilon=0.1, max_nodes=15):
    mined_topics = []
    while len(mined_topics) < topics and size(graph) and len(graph) >= 3:
        mined_topics.append(extract_topic(graph, epsilon, max_nodes))
        graph = induced_subgraph(graph, graph.keys() - mined_topics[-1].graph.keys())
    return mined_topics


def exit_rows(graph):
    states = batch_states(graph)
    topic, cap_steps = cap_graph(best_state(states)[1])
    history = [("peeled", step, state) for step, state in enumerate(states, 1)]
    history += [
        ("trimmed", step, state) for step, (state, _) in enumerate(cap_steps, 1)
    ]
    history += [("kept", None, topic)]
    latest_by_vertex = {
        v: (v, outcome, step, n)
        for outcome, step, state in history
        for v, n in degrees(state).items()
    }
    return list(latest_by_vertex.values())


def member_rows(topics):
    return [
        (rank, *row)
        for rank, t in enumerate(topics)
        for row in degrees(t.graph).items()
    ]


def trace_rows(topics):
    return [
        (rank, i, *step)
        for rank, t in enumerate(topics)
        for i, step in enumerate(t.steps, 1)
    ]


def summary_rows(topics):
    return [
        (
            rank,
            len(g),
            size(g),
            density(g),
            len(steps),
            density(parent),
            len(parent),
            len(parent) - len(g),
        )
        for rank, (g, steps, parent) in enumerate(topics)
    ]


def build_report(graph, posts):
    user_ids = ids_by_tag(posts, "user_id")
    post_ids = ids_by_tag(posts, "post_id")
    edges = sorted((src + dst, src, dst) for src, dst in sorted_edges(graph))
    return {
        "density": density(graph),
        "nb_unique_users": sum(len(user_ids[tag]) for tag in graph),
        "nb_unique_tweets": sum(len(post_ids[tag]) for tag in graph),
        "nodes": sorted(graph),
        "edges": [dict(zip(("edge", "source", "destination"), edge)) for edge in edges],
    }


def optimal_density(graph):
    subsets = (s for n in range(1, len(graph) + 1) for s in combinations(graph, n))
    return max(density(induced_subgraph(graph, subset)) for subset in subsets)


def shortest_paths(graph, sources):
    """Return the BFS distance and number of shortest paths to each reachable vertex."""
    distances = dict.fromkeys(sources, 0)
    path_counts = Counter(sources)
    queue = list(sources)
    for vertex in queue:
        for neighbour in graph[vertex]:
            if neighbour not in distances:
                distances[neighbour] = distances[vertex] + 1
                queue.append(neighbour)
            if distances[neighbour] == distances[vertex] + 1:
                path_counts[neighbour] += path_counts[vertex]
    return distances, path_counts


def components(graph):
    unvisited = set(graph)
    while unvisited:
        component = set(shortest_paths(graph, [unvisited.pop()])[0])
        unvisited -= component
        yield component


def core_numbers(graph):
    cores, k = {}, 0
    while graph:
        k = max(k, min(degrees(graph).values()))
        cores |= {vertex: k for vertex, degree in degrees(graph).items() if degree <= k}
        graph = induced_subgraph(graph, graph.keys() - cores.keys())
    return cores


def truss(graph, min_support):
    while True:
        support = {
            (a, b): len(graph[a].keys() & graph[b].keys())
            for a, b in sorted_edges(graph)
        }
        if all(count >= min_support for count in support.values()):
            return [(*edge, count) for edge, count in support.items()]
        graph = graph_of(
            edge for edge, count in support.items() if count >= min_support
        )


def betweenness(graph):
    bfs_results = {vertex: shortest_paths(graph, [vertex]) for vertex in graph}
    scores = dict.fromkeys(graph, 0.0)
    for a, b in combinations(graph, 2):
        (dist_a, paths_a), (dist_b, paths_b) = bfs_results[a], bfs_results[b]
        for v in (dist_a.keys() & dist_b.keys()) - {a, b}:
            if dist_a[v] + dist_b[v] == dist_a[b]:
                scores[v] += paths_a[v] * paths_b[v] / paths_a[b]
    return scores


def accumulated_betweenness(graph):
    """Compute ``betweenness`` with Brandes' algorithm, which is fast enough for larger graphs."""
    scores = dict.fromkeys(graph, 0.0)
    for source in graph:
        distances, paths = shortest_paths(graph, [source])
        dependency = {}
        for v in sorted(distances, key=distances.get, reverse=True)[:-1]:
            successors = [w for w in graph[v] if distances[w] > distances[v]]
            dependency[v] = sum(
                paths[v] / paths[w] * (1 + dependency[w]) for w in successors
            )
            scores[v] += dependency[v] / 2
    return scores


def modularity(graph, communities):
    m, degree = size(graph), degrees(graph)
    return sum(
        size(induced_subgraph(graph, community)) / m
        - (sum(degree[v] for v in community) / (2 * m)) ** 2
        for community in communities
    )
