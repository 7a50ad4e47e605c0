"""Best-fit-decreasing bin packing within a single task, using an AVL tree of bins ordered by remaining capacity."""

from collections.abc import Sequence
from typing import NamedTuple

# (remaining capacity, bin index)
Bin = tuple[int, int]


class _Node(NamedTuple):
    left: "_Node | None"
    bin: Bin
    right: "_Node | None"
    height: int


def pack_best_fit_decreasing(
    sizes: Sequence[int], capacity: int, max_bins: int | None = None
) -> list[int]:
    """Return each item's bin index, placing items in decreasing size order into the fullest bin that fits them.

    An item that fits in no bin opens a new one, so an oversized item gets its own bin. Once `max_bins` are open, it
    overfills the least loaded bin instead. Ties are broken by lowest item index and lowest bin index.
    """
    assignments = [0] * len(sizes)
    loads = []
    tree = None
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        tree, best_fit = _pop_ceiling(tree, (sizes[item], 0))
        if best_fit:
            bin_index = best_fit[1]
        elif len(loads) == max_bins:
            tree, (_, bin_index) = _pop_ceiling(tree, (capacity - min(loads), 0))
        else:
            bin_index = len(loads)
            loads.append(0)
        assignments[item] = bin_index
        loads[bin_index] += sizes[item]
        tree = _insert(tree, (capacity - loads[bin_index], bin_index))
    return assignments


def pack_evenly(sizes: Sequence[int], num_bins: int) -> list[int]:
    """Pack items into `num_bins` bins with the mean load as capacity. Loads differ by at most the largest item size.

    Items larger than the mean load each get their own bin and are excluded from the mean for the remaining bins.
    """
    remaining_size = sum(sizes)
    remaining_bins = num_bins
    for size in sorted(sizes, reverse=True):
        if size * remaining_bins <= remaining_size:
            break
        remaining_size = remaining_size - size
        remaining_bins = remaining_bins - 1
    return pack_best_fit_decreasing(sizes, remaining_size // remaining_bins, num_bins)


def _height(tree: _Node | None) -> int:
    return tree.height if tree else 0


def _make_node(left: _Node | None, key: Bin, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, key: Bin, right: _Node | None) -> _Node:
    """Build a node from two subtrees, applying an AVL rotation if their heights differ by two."""
    if _height(left) > _height(right) + 1:
        outer, child_key, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, child_key, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, child_key, inner.left),
            inner.bin,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, child_key, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), child_key, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.bin,
            _make_node(inner.right, child_key, outer),
        )
    return _make_node(left, key, right)


def _insert(tree: _Node | None, key: Bin) -> _Node:
    if not tree:
        return _Node(None, key, None, 1)
    if key < tree.bin:
        return _rebalance(_insert(tree.left, key), tree.bin, tree.right)
    return _rebalance(tree.left, tree.bin, _insert(tree.right, key))


def _pop_ceiling(
    tree: _Node | None, lower_bound: Bin
) -> tuple[_Node | None, Bin | None]:
    """Remove the smallest bin at or above `lower_bound`. Return the updated tree and the removed bin, if any."""
    if not tree:
        return None, None
    if tree.bin < lower_bound:
        right, found = _pop_ceiling(tree.right, lower_bound)
        return _rebalance(tree.left, tree.bin, right) if found else tree, found
    left, found = _pop_ceiling(tree.left, lower_bound)
    if found:
        return _rebalance(left, tree.bin, tree.right), found
    right, successor = _pop_ceiling(tree.right, lower_bound)
    return _rebalance(left, successor, right) if successor else left, tree.bin
