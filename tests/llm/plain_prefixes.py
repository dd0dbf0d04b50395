"""A plain statement of the prefix tree, over all beginnings of all conversations."""

import hashlib


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Rows of the tree for conversation ids with their turns in order."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = {p: [0, 0, 0] for p in members}  # children, leaves, characters saved
    for path in members:
        if path:
            rows[path[:-1]][0] += 1
    for path, convs in members.items():
        saved = (len(convs) - 1) * len(path[-1][1]) if path else 0
        leaf = rows[path][0] == 0
        for d in range(len(path) + 1):
            rows[path[:d]][1] += leaf
            rows[path[:d]][2] += saved
    out = set()
    for path, convs in members.items():
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(path))))
        out.add((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), *rows[path],
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out
