import random
from itertools import combinations

from mixtab.llm.line_dedup import near_lines, without_near_lines

SCHEMA = "doc_id long, text string, removed_lines string"


def shingles(line):
    line = line.strip().lower()
    return {line[i : i + 12] for i in range(max(1, len(line) - 11))}


def groups_by_brute_force(lines):
    parent = {line: line for line in lines}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    sets = {line: shingles(line) for line in lines}
    for a, b in combinations(lines, 2):
        both = len(sets[a] & sets[b])
        if both >= 0.8 * (len(sets[a]) + len(sets[b]) - both):
            parent[root(a)] = root(b)
    return len({root(x) for x in lines})


def made_up_lines(n_groups, copies, seed=1):
    """Made-up lines in groups of copies with zero to three edited words."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 9)))
    for _ in range(n_groups):
        base = [word() for _ in range(40)]
        for _ in range(copies):
            line = list(base)
            for at in rng.sample(range(40), rng.randint(0, 3)):
                line[at] = word()
            yield " ".join(line)


def test_finds_the_groups_of_brute_force(spark):
    lines = sorted(set(made_up_lines(12, 30)))
    docs = spark.createDataFrame([(i, line, None) for i, line in enumerate(lines)], SCHEMA)
    kept = [r for r in without_near_lines(docs).collect() if r.text]
    want = groups_by_brute_force(lines)
    assert want <= len(kept) <= want * 1.05 + 1


def test_edited_copies_that_only_their_original_links(spark):
    """Made-up lines: 3,000 copies, each with three edits of its own, are less like one another than like the original."""
    rng = random.Random(5)
    letter = lambda: rng.choice("abcdefghijklmnopqrstuvwxyz     ")
    original = "".join(letter() for _ in range(400)).strip().ljust(400, "x")
    copies = []
    for _ in range(3000):
        copy = list(original)
        for at in rng.sample(range(20, 380, 20), 3):
            copy[at + rng.randrange(8)] = rng.choice("0123456789") + rng.choice("0123456789")
        copies.append("".join(copy))
    like = lambda a, b: len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
    assert min(like(original, c) for c in copies) >= 0.8
    assert sum(like(a, b) < 0.8 for a, b in zip(copies, copies[1:])) > 2000
    docs = spark.createDataFrame([(i, line, None) for i, line in enumerate([*copies, original])], SCHEMA)
    assert without_near_lines(docs).where("text <> ''").count() <= 10


def test_lines_without_spaces(spark):
    """Made-up lines of Chinese characters and a long address: a character more near the start leaves them near copies."""
    rng = random.Random(6)
    for signs in ("".join(map(chr, range(0x4E00, 0x5200))), "abcdefghijklmnopqrstuvwxyz0123456789/-_"):
        line = "".join(rng.choices(signs, k=200))
        docs = spark.createDataFrame([(1, line, None), (2, line[:3] + signs[0] + line[3:], None), (3, line[::-1], None)], SCHEMA)
        assert [r.doc_id for r in without_near_lines(docs).where("text <> ''").orderBy("doc_id").collect()] == [1, 3]


def test_one_line_of_each_group_stays(spark):
    a, b = "The quick brown fox jumps over the lazy dog again and again", "https://example.org/a/very/long/path/without/any/space/1"
    rows = [
        (2, f"{a}\n\nown line two\n{a.upper()}", "x"), (1, f"{a}\nown line one", "x"), (3, None, "x"), (4, "", "x"), (5, f" {a} ", "x"),
        (6, b, "x"), (7, b.replace("very/long", "quite/another"), "x"), (8, "no", "x"), (8, "no", "x"), (None, "no", "x"), (8, "else", "x"),
    ]
    got = without_near_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    texts = sorted(((r.doc_id or 0, r.text, r.removed_lines) for r in got), key=repr)
    assert texts == sorted([
        (2, "\nown line two", 2), (1, f"{a}\nown line one", 0), (3, None, 0), (4, "", 0), (5, "", 1), (6, b, 0),
        (7, b.replace("very/long", "quite/another"), 0), (8, "", 1), (8, "", 1), (0, "no", 0), (8, "else", 0),
    ], key=repr)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_lines(empty).count() == 0 and without_near_lines(empty).count() == 0
