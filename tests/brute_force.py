"""Pure-Python reference implementations of the graph algorithms, using adjacency sets."""

from collections import Counter, defaultdict


def distances(neighbors: dict, source) -> dict:
    distance, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbor in neighbors[vertex]:
            if neighbor not in distance:
                distance[neighbor] = distance[vertex] + 1
                queue.append(neighbor)
    return distance


def pagerank_scores(vertices, transition_probs: dict) -> dict:
    scores = dict.fromkeys(vertices, 1.0)
    for _ in range(25):
        new_scores = dict.fromkeys(vertices, 0.15)
        for (source, target), probability in transition_probs.items():
            new_scores[target] += 0.85 * probability * scores[source]
        max_delta, scores = (
            max(abs(new_scores[v] - scores[v]) for v in vertices),
            new_scores,
        )
        if max_delta < 0.001:
            break
    return scores


def pagerank(neighbors: dict) -> dict:
    return pagerank_scores(
        neighbors,
        {
            (src, dst): 1 / len(adjacent)
            for src, adjacent in neighbors.items()
            for dst in adjacent
        },
    )


def closeness(neighbors: dict) -> list[tuple]:
    rows = []
    for vertex in neighbors:
        lengths = [length for length in distances(neighbors, vertex).values() if length]
        rows.append(
            (
                vertex,
                len(lengths),
                len(lengths) / (sum(lengths) or 1),
                sum((1 / n for n in lengths), 0.0),
            )
        )
    return rows


def betweenness(neighbors: dict) -> dict:
    scores = dict.fromkeys(neighbors, 0.0)
    for source in neighbors:
        level = distances(neighbors, source)
        parents = {
            v: [u for u in neighbors[v] if level[u] == level[v] - 1] for v in level
        }
        path_counts, dependency = {}, defaultdict(float)
        for vertex in level:
            path_counts[vertex] = (
                sum(path_counts[parent] for parent in parents[vertex]) or 1
            )
        for vertex in list(level)[:0:-1]:
            scores[vertex] += dependency[vertex] / 2
            for parent in parents[vertex]:
                dependency[parent] += (
                    path_counts[parent] / path_counts[vertex] * (1 + dependency[vertex])
                )
    return scores


def strong_components(neighbors: dict) -> list[tuple]:
    in_neighbors = {vertex: set() for vertex in neighbors}
    for vertex, adjacent in neighbors.items():
        for neighbor in adjacent:
            in_neighbors[neighbor].add(vertex)
    rows = {}
    for vertex in sorted(neighbors):
        if vertex not in rows:
            members = (
                distances(neighbors, vertex).keys()
                & distances(in_neighbors, vertex).keys()
            )
            rows |= {member: (member, vertex, len(members)) for member in members}
    return list(rows.values())


def core_numbers(neighbors: dict) -> dict:
    cores, remaining, k = {}, set(neighbors), 0
    while remaining:
        low_degree = {
            vertex for vertex in remaining if len(neighbors[vertex] & remaining) <= k
        }
        cores |= dict.fromkeys(low_degree, k)
        remaining, k = remaining - low_degree, k + (not low_degree)
    return cores


def label_propagation(neighbors: dict) -> list[tuple]:
    labels = {vertex: vertex for vertex in neighbors}
    for _ in range(10):
        label_counts = {
            v: Counter(labels[neighbor] for neighbor in adjacent or [v])
            for v, adjacent in neighbors.items()
        }
        labels = {
            v: min((-count, label) for label, count in counts.items())[1]
            for v, counts in label_counts.items()
        }
    sizes = Counter(labels.values())
    return [(vertex, label, sizes[label]) for vertex, label in labels.items()]


def modularity(neighbors: dict, community: dict) -> float:
    total_degree = sum(map(len, neighbors.values()))
    volumes = Counter()
    for vertex, adjacent in neighbors.items():
        volumes[community[vertex]] += len(adjacent)
    internal_degree = sum(
        community[src] == community[dst]
        for src, adjacent in neighbors.items()
        for dst in adjacent
    )
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


def sequential_louvain(neighbors: dict) -> dict:
    membership, total_degree = {vertex: vertex for vertex in neighbors}, sum(
        map(len, neighbors.values())
    )
    while True:
        weights = defaultdict(Counter)
        for vertex, adjacent in neighbors.items():
            weights[membership[vertex]].update(
                membership[neighbor] for neighbor in adjacent
            )
        community, volume = {v: v for v in weights}, {
            v: edge_weights.total() for v, edge_weights in weights.items()
        }
        moved = True
        while moved:
            moved = False
            for vertex, edge_weights in weights.items():
                old_community, community_weights = community[vertex], Counter(
                    {community[vertex]: 0}
                )
                for neighbor in edge_weights.keys() - {vertex}:
                    community_weights[community[neighbor]] += edge_weights[neighbor]
                volume[old_community] -= edge_weights.total()
                gains = {
                    c: weight * total_degree - edge_weights.total() * volume[c]
                    for c, weight in community_weights.items()
                }
                community[vertex] = max(gains, key=gains.get)
                volume[community[vertex]] += edge_weights.total()
                moved |= community[vertex] != old_community
        if len(set(community.values())) == len(community):
            return membership
        membership = {vertex: community[label] for vertex, label in membership.items()}


def simple_paths(neighbors: dict, source, max_length: int):
    stack = [(source,)]
    while stack:
        path = stack.pop()
        yield path
        if len(path) <= max_length:
            stack += [
                (*path, neighbor)
                for neighbor in neighbors[path[-1]]
                if neighbor not in path
            ]
