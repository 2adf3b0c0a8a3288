"""Suffix sorting by the deep-shallow method, down to a fixed depth."""

from __future__ import annotations

import numpy as np

SHALLOW = 32


def sort_suffixes(text: bytes, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the suffixes of ``text`` at ``starts`` by their first ``depth`` bytes.

    ``text`` must go on for ``depth`` bytes from each start. Returns the order
    (indices into ``starts``) and, for each place in it, whether the suffix
    there has the same ``depth`` bytes as the one before.

    Up to a shallow depth a multikey quicksort splits the suffixes on eight
    bytes at a time, going on only where some are still tied. Those that share
    more are put in order by a blind trie for each tied group.
    """
    data = np.frombuffer(text + bytes(8), np.uint8).astype(np.uint64)
    eight = data[:-7] << np.uint64(56)
    for i in range(1, 8):
        eight |= data[i : len(data) - 7 + i] << np.uint64(56 - 8 * i)
    order, same = np.arange(len(starts)), np.zeros(len(starts), bool)
    tied, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    reached = 0
    while reached + 8 <= min(SHALLOW, depth) and len(tied):
        keys = eight[starts[order[tied]] + reached]
        by = np.lexsort((keys, group))
        order[tied], keys, reached = order[tied[by]], keys[by], reached + 8
        equal = np.append(False, (keys[1:] == keys[:-1]) & (group[1:] == group[:-1]))
        same[tied] = equal
        among = equal | np.append(equal[1:], False)
        group = np.cumsum(~equal)[among]
        tied = tied[among]
    if reached < depth and len(tied):
        at = starts[order[tied]]
        rest = [text[a:b] for a, b in zip((at + reached).tolist(), (at + depth).tolist())]
        members, bounds = order[tied], np.flatnonzero(np.append(True, group[1:] != group[:-1])).tolist()
        for first, last in zip(bounds, [*bounds[1:], len(tied)]):
            place = first
            for leaf in blind_trie(rest[first:last]):
                order[tied[place : place + len(leaf)]] = members[[first + i for i in leaf]]
                same[tied[place]] = False
                place += len(leaf)
    return order, same


def blind_trie(texts: list[bytes]) -> list[list[int]]:
    """Texts of one length in order: the indices of each different one.

    A node knows only the position at which its texts first differ. A text
    goes down by the bytes at these positions, is compared with the one leaf
    that it meets, and enters where the two part.
    """
    root: list = [texts[0], [0]]  # a leaf: text, members; a node: position, children by byte
    for i, text in enumerate(texts[1:], 1):
        node = root
        while type(node[0]) is int:
            children = node[1]
            node = children.get(text[node[0]]) or next(iter(children.values()))
        if node[0] == text:
            node[1].append(i)
            continue
        differing = int.from_bytes(node[0]) ^ int.from_bytes(text)
        parts, other = len(text) - (differing.bit_length() + 7) // 8, node[0]
        node = root
        while type(node[0]) is int and node[0] < parts:
            node = node[1][text[node[0]]]
        if type(node[0]) is int and node[0] == parts:
            node[1][text[parts]] = [text, [i]]
        else:
            below = list(node)
            node[:] = parts, {other[parts]: below, text[parts]: [text, [i]]}
    leaves, todo = [], [root]
    while todo:
        node = todo.pop()
        if type(node[0]) is int:
            todo += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            leaves.append(node[1])
    return leaves
