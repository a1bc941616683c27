from itertools import combinations

from marquee.llm import decontamination as dc


def run(spark, docs, items):
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, item_id int, words string")
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    return {tuple(r) for r in dc.contaminated(documents, benchmark).collect()}


def brute_force(docs, items):
    found = set()
    for item, asked in set(items):
        v = (asked or "").lower().split()
        for doc, text in set(docs):
            w = (text or "").lower().split()
            best = None
            for first in range(1 - len(v), len(w)) if v and None not in (doc, item) else ():
                same = [0 <= first + i < len(w) and w[first + i] == x for i, x in enumerate(v)]
                span = min(13, len(v))
                if any(sum(same[i : i + span]) >= span - span * 2 // 13 for i in range(len(v) - span + 1)):
                    best = max(best or (0, 0), (sum(same), -first))
            if best:
                found.add((doc, item, -best[1], len(v), best[0]))
    return found


def test_equals_comparison_of_all_positions(spark, words):
    items = [(i, " ".join(words(n, 500 + i))) for i, n in enumerate([13, 14, 20, 40, 60, 30, 11, 10])]
    items += [(90, None), (91, ""), (92, "a b c"), (None, items[0][1]), items[2]]
    docs = []
    for number, (_, asked) in enumerate(items[:8]):
        passage = asked.split()
        for changed in range(5):
            edited = [f"other{i}" if changed and i % (15 // changed) == 2 else w for i, w in enumerate(passage)]
            docs.append((10 * number + changed, " ".join(words(50, number) + edited + words(30, changed))))
        docs.append((10 * number + 7, " ".join(passage[: len(passage) // 2]).upper()))
    docs += [(100, None), (101, ""), (102, "word"), (None, items[1][1]), docs[0], (103, " ".join(words(40_000, 3)) + " " + items[3][1])]
    assert run(spark, docs, items) == brute_force(docs, items)


def test_short_items_are_found_with_changed_words(spark, words):
    items = [(n, " ".join(words(n, 900 + n))) for n in range(1, 13)]
    docs = []
    for n, asked in items:
        passage = asked.split()
        around = words(30, n), words(20, 50 + n)
        docs.append((100 * n, " ".join([*around[0], *passage, *around[1], *passage])))
        for at in range(n):
            edited = [*passage[:at], "other", *passage[at + 1 :]]
            docs.append((100 * n + 1 + at, " ".join([*around[0], *edited, *around[1]])))
        docs.append((100 * n + 50, " ".join(passage[1:])))
    found = run(spark, docs, items)
    assert found == brute_force(docs, items)
    pairs = {row[:2] for row in found}
    assert all((100 * n, n) in pairs for n, _ in items)
    assert all((100 * n + 1 + at, n) in pairs for n in range(7, 13) for at in range(n))


def test_empty_tables(spark, words):
    some = [(1, " ".join(words(20, 1)))]
    assert run(spark, [], some) == run(spark, some, []) == set()


def test_masks_tolerate_every_pair_of_changed_words():
    for changed in combinations(range(dc.WINDOW), dc.WINDOW - dc.MATCHING):
        assert any(
            not {start + offset for offset in mask} & set(changed)
            for mask in dc.MASKS
            for start in range(dc.WINDOW - mask[-1])
        )
