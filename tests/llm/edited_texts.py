"""Made-up texts with copies, edits and shared passages, and their groups by comparing all of them."""

import itertools
import random


def groups_by_brute_force(rows, percent):
    """Set size and component of each row by comparing all sets of word tuples."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            root[find(i)] = find(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            smallest[find(i)] = min(doc_id, smallest.get(find(i), doc_id))
    return sorted(((d, len(s), smallest.get(find(i), d)) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=str)


def edited_texts(seed):
    """Rows of ``doc_id`` and ``text``."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.choice([5, 5, 5, 12, 20])))
    texts = ["", None, " \n", "one", "One", "one two three", "A b\tc d E f", "a b c d e f", "É a b c d", "é a b c d", "x " * 20_000]
    texts += ["y" * 400 + " b c d e", "y" * 401 + " b c d e", "z\x00 a", "z a", "nul\x00"]
    common = [word() for _ in range(12)]
    texts += [" ".join(common + [word() for _ in range(rng.randint(1, 12))]) for _ in range(60)]  # a shared passage
    for _ in range(12):  # chains of edits: neighbours are alike, ends need not be
        words = [word() for _ in range(rng.choice([30, 80]))]
        for _ in range(rng.randint(2, 25)):
            texts.append(" ".join(words))
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = word()
    rows = [(i, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows + [rows[5], (None, texts[-1]), (3, texts[-1]), (None, "nothing like it here at all")]
