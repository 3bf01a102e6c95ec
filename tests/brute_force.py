"""Pure-Python reference implementations used to verify the distributed graph algorithms."""


def brute_force_components(edges):
    labels = {node: node for edge in edges for node in edge}
    for source, target in edges:
        min_label, max_label = sorted((labels[source], labels[target]))
        labels = {
            node: min_label if label == max_label else label
            for node, label in labels.items()
        }
    return sorted((node, label) for node, label in labels.items() if node != label)


def brute_force_page_rank(nodes, edges, iterations=20):
    out_neighbours = {
        node: [target for source, target in edges if source == node] for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_neighbours[node]
        )
        new_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for source, target in edges:
            new_scores[target] += 0.85 * scores[source] / len(out_neighbours[source])
        scores = new_scores
    return scores
