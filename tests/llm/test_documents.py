"""Operators on documents against brute force over small made-up texts with odd rows."""

import random
import re
from collections import Counter

import numpy as np

from engagelens.llm import decontaminate, line_dedup, mixing, near_dedup, quality
from engagelens.llm.components import components

WORDS = [f"w{i}" for i in range(400)]


def prose(seed, n=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


def test_repetition_counts_and_verdict(texts):
    rows = [(prose(1), "a"), ("one two three four five six seven eight " * 6, "a"), (None, None), ("", "b"),
            (prose(2) + "\nsame line\nsame line\n\n", "a"), ("é" * 5000 + "  <b>", "a")]
    got = {r.doc_id: r for r in quality.repetition_report(texts(*rows)).collect()}
    for i, (text, _) in enumerate(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        hit = {k + j for k, run in enumerate(runs) if Counter(runs)[run] > 1 for j in range(8)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(hit))
    assert [got[i].kept for i in range(6)] == [True, False, False, False, True, False]
    assert got[4].n_dup_lines == 1
    assert quality.drop_repetitive(texts(*rows)).count() == 2
    assert quality.repetition_report(texts().limit(0)).count() == 0


def shingles(text, n=2):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def test_near_duplicates_equal_brute_force(texts):
    draw = random.Random(5)
    base = prose(3, 120).split()
    rows = [(None, "a"), ("", "a"), ("one", "a"), ("ONE ", "b"), (prose(4), "a")]
    for changes in [0, 0, 1, 2, 3, 4, 5, 6, 8, 10, 12] * 4:
        copy = list(base)
        for at in draw.sample(range(120), changes):
            copy[at] = draw.choice(WORDS)
        rows.append((" ".join(copy), "a"))
    sets = [shingles(text) for text, _ in rows]
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = near_dedup.near_duplicates(texts(*rows), shingle=2).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group))
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(x) for i, x in enumerate(sets)}
    assert near_dedup.near_duplicates(texts().limit(0)).count() == 0


def test_copies_behind_a_related_text(texts, monkeypatch):
    # The first text is related to a large group of near copies, but too different to be one of them.
    draw = random.Random(6)
    base, rows = prose(5, 300).split(), []
    for changes in [8] + [2] * 500:
        copy = list(base)
        for at in draw.sample(range(300), changes):
            copy[at] = f"new{draw.randrange(1000)}"
        rows.append((" ".join(copy), "a"))
    left, rest = [], near_dedup._rest
    monkeypatch.setattr(near_dedup, "_rest", lambda placed, sets: left.append(placed.count()) or rest(placed, sets))
    got = near_dedup.near_duplicates(texts(*rows)).collect()
    assert {r.doc_id: r.component_id for r in got} == {0: 0} | dict.fromkeys(range(1, 501), 1)
    # No copy has to be compared with all others.
    assert left == [0]


def test_links_at_the_limit_are_found(texts):
    # Pairs of texts with just over 80 percent in common: 9 of 10 at least must be found.
    draw = random.Random(7)
    rows, linked = [], 0
    for i in range(200):
        words = [f"p{i}w{draw.randrange(10**6)}" for _ in range(200)]
        other = list(words)
        for at in draw.sample(range(0, 200, 6), 4):
            other[at] = "changed"
        a, b = shingles(" ".join(words), 5), shingles(" ".join(other), 5)
        linked += 100 * len(a & b) >= 80 * len(a | b)
        rows += [(" ".join(words), "a"), (" ".join(other), "a")]
    found = near_dedup.near_duplicates(texts(*rows)).where("not kept").count()
    assert linked == 200 and found >= 199


def test_one_row_of_each_group_stays(spark):
    twice, unnamed, shared, unique = (prose(i) for i in range(4))
    rows = [(5, twice), (5, twice), (None, unnamed), (None, unnamed), (1, shared), (7, shared + " end"), (7, unique),
            (None, twice), (8, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in near_dedup.keep_one_of_each(docs).collect()]
    assert Counter(got) == Counter([(5, twice), (None, unnamed), (1, shared), (7, unique), (8, None), (8, None)])


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_benchmark_passages(spark, texts):
    item = prose(7, 14)
    rows = [(f"before {item.upper()}, after", "a"), (" ".join(item.split()[:9]), "a"), ("say Short One!", "a"),
            (None, "a"), (prose(8) + "\n" + item, "a")]
    bench = spark.createDataFrame([(1, item), (2, "short one"), (3, None), (None, ""), (4, item)], "item_id int, text string")
    docs = texts(*rows)
    expected = {0: (14, ["1", "4"]), 1: (0, []), 2: (2, ["2"]), 3: (0, []), 4: (14, ["1", "4"])}
    for size in (decontaminate.BLOCK_WORDS, 10):
        got = decontaminate.benchmark_hits(docs, bench, block_words=size).collect()
        assert {r.doc_id: (r.n_hit, r["items"]) for r in got} == expected
    left = {r.doc_id: r.text for r in decontaminate.remove_benchmark(docs, bench).collect()}
    assert left == {1: rows[1][0], 3: None, 4: rows[4][0][: -len(item)]}


def test_benchmark_passages_end_with_their_text(spark, texts):
    item = prose(7, 30).split()
    docs = texts((" ".join(item[:15]), "a"), (" ".join(item[15:]), "a"), ("say short", "a"), ("one more", "a"))
    bench = spark.createDataFrame([(1, " ".join(item)), (2, "word"), (3, "short one")], "item_id int, text string")
    got = decontaminate.benchmark_hits(docs.coalesce(1), bench).collect()
    assert {r.doc_id: (r.n_hit, r["items"]) for r in got} == {0: (15, ["1"]), 1: (15, ["1"]), 2: (0, []), 3: (0, [])}


def test_blocks_of_items_cut_like_one(spark, texts):
    items = [prose(70 + i, 12) for i in range(4)]
    a, b = items[0].split(), items[1].split()
    bench = [*items, " ".join([*a[6:], *b[:6]])]
    rows = [(f"{prose(1, 16)} {items[i]} {items[j]}", "a") for i in range(4) for j in range(i)]
    rows += [(f"{prose(2)} {' '.join([*a, *b[:6]])} end", "a"), (None, "a"), (prose(3), "a")]
    rows += [(f"{prose(4)} {' '.join(b[:5])} {items[i]} {' '.join(b[5:])} end", "a") for i in (0, 2, 3)]
    bench = spark.createDataFrame(list(enumerate(bench)), "item_id int, text string")
    for size in (decontaminate.BLOCK_WORDS, 60):
        got = decontaminate.remove_benchmark(texts(*rows), bench, block_words=size)
        assert got.columns == texts(*rows).columns
        left = {r.doc_id: " ".join((r.text or "").split()) for r in got.collect()}
        assert left == {6: f"{prose(2)} end", 7: "", 8: prose(3)} | {i: f"{prose(4)} end" for i in (9, 10, 11)}


def test_site_lines(texts):
    rows = [(f"menu\npage {i}\n", "big") for i in range(20)] + [("menu\nalone", "small"), (None, None), ("menu", "big")]
    got = {r.doc_id: r.text for r in line_dedup.drop_site_lines(texts(*rows)).collect()}
    assert got[3] == "page 3\n"
    assert (got[20], got[21], got[22]) == ("menu\nalone", None, "menu")


def test_near_copies_keep_the_lines_they_share(texts):
    shared = [prose(i, 12) for i in range(5)]
    rows = [("\n".join([*shared, f"changed in copy {i}"]), "a") for i in range(20)]
    rows += [(prose(100 + i), "a") for i in range(60)]
    docs = texts(*rows)
    whole = line_dedup.drop_site_lines(docs)
    assert {r.doc_id: r.text for r in whole.collect()} == {i: text for i, (text, _) in enumerate(rows)}
    assert near_dedup.keep_one_of_each(whole).count() == 61


def test_long_lines_and_small_sites_have_boilerplate_too(texts):
    notice = prose(1, 20)
    rows = [(prose(10 + i) + f"\nRead\n{notice}" * (i < 6), "big") for i in range(100)]
    rows += [(f"menu\n{prose(200 + i)}" + "\ntwice" * (i < 2), "small") for i in range(3)] + [("menu\nalone", "one")]
    got = {r.doc_id: r.text for r in line_dedup.drop_site_lines(texts(*rows)).collect()}
    assert got[0] == f"{prose(10)}\nRead"
    assert (got[100], got[103]) == (f"{prose(200)}\ntwice", "menu\nalone")


def test_mix_meets_its_targets(texts):
    rows = [(prose(i, 5 + i % 40), "abcd"[i % 4] if i % 9 else None) for i in range(600)] + [(None, "a"), ("", "e")]
    docs = texts(*rows)
    for block in (5000, 20):
        got = mixing.mix_copies(docs, block_rows=block).collect()
        assert len(got) == len(rows)
        taken, target = Counter(), {}
        for r in got:
            taken[r.source] += r["size"] * r.copies
            target[r.source] = r.target
            assert r.copies <= 3
        assert abs(sum(target.values()) - sum(r["size"] for r in got)) < 1e-6
        assert all(abs(taken[s] - target[s]) <= 0.05 * target[s] + 1 for s in target)
    again = mixing.mix_copies(docs.repartition(5), block_rows=20).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in got}


def test_mix_takes_rows_without_a_key(spark):
    rows = [(i if i % 3 else None, prose(i), "a") for i in range(30)] + [(1, prose(50), "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mixed_documents(docs).collect()
    assert Counter(tuple(r) for r in got) == Counter((*row, 1) for row in rows)


def test_parities_never_differ_more_than_the_sets():
    draw = np.random.default_rng(8)
    for size in (0, 1, 50, 5000):
        shared, own, other = (draw.integers(0, 2**64, n, np.uint64) for n in (size, size // 4, 20))
        parities = [near_dedup._parity(np.concatenate([shared, x])) for x in (own, other)]
        different = sum(int(x).bit_count() for x in (parities[0] ^ parities[1]).view(np.uint64))
        assert different <= len(own) + len(other)
        assert size == 5000 or different > 0.9 * (len(own) + len(other)) - 2
