"""Ordered decision diagrams over filter failure bitmasks, with document counts on the nodes.

Each level tests one filter. A node's ``weight`` counts the documents on any single path to it, and
identical subgraphs are shared. Swapping two adjacent levels leaves all other levels unchanged; see
Rudell, "Dynamic variable ordering for ordered binary decision diagrams" (1993).
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from operator import add

from hiremill.execution import register_pickle_by_value

register_pickle_by_value(__name__)

Weight = tuple[int, ...]


@dataclass(eq=False)
class Node:
    """A diagram node. Leaves have no children; the sentinel for zero documents has itself as both children."""

    weight: Weight
    passed: "Node | None" = None
    failed: "Node | None" = None


class Diagram:
    """Decision diagram built from a non-empty mapping of bitmasks to ``weights``. Bit ``i`` is set if filter ``i`` failed."""

    def __init__(self, weights: Mapping[int, Weight], n_filters: int):
        self.order = list(range(n_filters))
        self._none = Node((0,) * len(next(iter(weights.values()))))
        self._none.passed = self._none.failed = self._none
        self._levels: list[list[Node]] = []

        leaves = {weight: Node(weight) for weight in weights.values()}
        nodes_by_path = {mask: leaves[weight] for mask, weight in weights.items()}
        for bit in (1 << level for level in reversed(self.order)):
            unique_table = {}
            nodes_by_path = {
                path: self._node(
                    unique_table,
                    nodes_by_path.get(path, self._none),
                    nodes_by_path.get(path | bit, self._none),
                )
                for path in {mask & ~bit for mask in nodes_by_path}
            }
            self._levels.insert(0, list(unique_table.values()))
        self.root = nodes_by_path[0]

    @property
    def level_sizes(self) -> list[int]:
        return [len(nodes) for nodes in self._levels]

    def swap(self, level: int) -> None:
        """Swap the filters at ``level`` and ``level + 1``, updating the upper level's nodes in place."""
        unique_table = {}
        for node in self._levels[level]:
            passed, failed = node.passed, node.failed
            node.passed = self._node(unique_table, passed.passed, failed.passed)
            node.failed = self._node(unique_table, passed.failed, failed.failed)
        self._levels[level + 1] = list(unique_table.values())
        self.order[level], self.order[level + 1] = (
            self.order[level + 1],
            self.order[level],
        )

    def all_pass_path(self) -> Iterator[tuple[Weight, Weight]]:
        """Yield the kept and removed weights for each filter when the filters are applied in ``order``."""
        node = self.root
        for _ in self.order:
            yield node.passed.weight, node.failed.weight
            node = node.passed

    def every_order(self) -> Iterator[tuple[int, ...]]:
        """Yield every permutation of the filters, reordering the diagram in place with one swap per step."""
        yield tuple(self.order)
        for level in generate_adjacent_swaps(len(self.order)):
            self.swap(level)
            yield tuple(self.order)

    def _node(self, unique_table: dict, passed: Node, failed: Node) -> Node:
        if passed is failed is self._none:
            return self._none
        if (passed, failed) not in unique_table:
            unique_table[passed, failed] = Node(
                tuple(map(add, passed.weight, failed.weight)), passed, failed
            )
        return unique_table[passed, failed]


def generate_adjacent_swaps(n_items: int) -> Iterator[int]:
    """Yield the indices of adjacent swaps that visit every permutation exactly once (Steinhaus-Johnson-Trotter).

    The last item sweeps back and forth across the others, which advance by one swap between sweeps.
    """
    if n_items < 2:
        return
    sweep = range(n_items - 2, -1, -1)
    yield from sweep
    for index in generate_adjacent_swaps(n_items - 1):
        yield index + (sweep.step < 0)
        sweep = sweep[::-1]
        yield from sweep
