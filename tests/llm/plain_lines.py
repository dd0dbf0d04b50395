"""When two lines nearly repeat each other, stated plainly."""


def near_lines(a, b):
    """Whether two lists of words are equal, or one edit for eight words turns one into the other."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(a) < 8 or len(b) - len(a) > 1:
        return a == b
    most = min(len(b) // 8, 15)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= most
    before, after = 0, sum(x != y for x, y in zip(a, b[1:]))
    least = after
    for i, word in enumerate(a):
        before += word != b[i]
        after -= word != b[i + 1]
        least = min(least, before + after)
    return least + 1 <= most
