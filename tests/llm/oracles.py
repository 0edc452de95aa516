"""Plain-Python answers for small inputs, and texts made up for the tests."""

import hashlib
import random
import re
from collections import Counter

SPACES = " \t\n\v\f\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_text(n, seed):
    words = "the of ünd la casa river stone Blue green, walks under; old bridge 7 times — night".split()
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + str(rng.randrange(300)) for _ in range(n))


#: Null, empty and blank texts, odd white space, beyond-ASCII spaces, repeated words and lines.
ODD_TEXTS = [
    None, "", " ", "\n", "\n\n a \n", "one", "One  two\tthree", "x\r\ny\x0bz", "é ß 日本 語", "a " * 400, "Same line\nsame LINE \n\nSame line",
    "tail\n", " wide \x85 space",
]


def odd_documents():
    """``(doc_id, text, n_words)`` rows: odd texts, copies, near copies, repeated rows and a null id.

    The last column has a name that results use too.
    """
    base = made_up_text(300, 1)
    near = base.split()
    near[150] = "changed"
    texts = ODD_TEXTS + [base, base, " ".join(near), base + "\n" + made_up_text(60, 2), made_up_text(30000, 3), made_up_text(60, 2)]
    rows = [(i * 3, text, "clash") for i, text in enumerate(texts)]
    return rows + [rows[14], (None, made_up_text(80, 4), "clash")]


def without_frequent_lines(texts, least):
    keyed = [[(line, lower(line.strip(SPACES))) for line in (text or "").split("\n")] for text in texts]
    counts = Counter(key for lines in keyed for key in {key for _, key in lines})
    return ["\n".join(line for line, key in lines if not key or counts[key] < least) for lines in keyed]


def without_earlier_windows(rows, size):
    """``(doc_id, text)`` rows in order of id; words in windows that start earlier go."""
    seen, out = set(), []
    for doc_id, text in rows:
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - size + 1):
            window = tuple(words[k : k + size])
            gone |= set(range(k, k + size)) if window in seen else set()
            seen.add(window)
        out.append((doc_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


def shingles(text, size):
    words = WORD.findall(lower(text or ""))
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def components(sets, percent):
    """The smallest id reachable by links, from a dict of sets by id."""
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label
