import re

from marquee.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_exact_phrases_equal_a_scan_of_all_words(spark, tmp_path, words):
    filler = " ".join(words(5000, 1))
    texts = [
        None, "", "...", "CC-BY", "cc by cc by CC\nBY", "xcc by", "cc byé", "All rights  reserved. ALL-RIGHTS-RESERVED",
        "GNU General Public License", "general public licenses", filler + " cc by " + filler, "É cc by ß all rights reserved",
        "Relaesed under the MIT Licence.", "cc cc by by", "K all rights reserved",
    ]
    rows = [(i, t, 3, "clash") for i, t in enumerate(texts)] + [(3, "CC-BY", 3, None)]
    spark.createDataFrame(rows, "doc_id long, text string, n_words int, _text string").drop("_text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    got = licenses.document_licenses(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for r in got:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or "")
        found = WORD.findall(lowered)
        places = [
            (i, n.label)
            for n in licenses.PHRASES
            for i in range(len(found))
            if found[i : i + len(n.words.split())] == n.words.split()
        ]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(found), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})),
        )
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))
        assert (r.score > 0) == bool(r.labels) and r.score <= 1
    assert next(r for r in got if r.doc_id == 12).labels == "mit"


def test_every_notice_is_found_with_its_errors():
    search = licenses.NoticeSearch(licenses.NOTICES)
    for notice in licenses.NOTICES:
        size = len(notice.words)
        places = [size * (2 * i + 1) // (2 * notice.errors) for i in range(notice.errors)]
        for change in ("", "q", "qq"):
            text = notice.words
            for p in reversed(places):
                if text[p] != " ":
                    text = text[:p] + (change if len(change) < 2 else text[p] + "q") + text[p + 1 :]
            count, matches = search.find(f"some text {text} and more")
            assert notice.label in {m[0] for m in matches}, text
            assert any(m[1] == 2 for m in matches)


def test_notices_that_follow_each_other_are_all_found():
    search = licenses.NoticeSearch(licenses.NOTICES)
    for notice in licenses.NOTICES:
        typo = notice.words[:5] + notice.words[6:] if notice.words[5] != " " else notice.words
        _, matches = search.find(f"{typo} {notice.words} {typo}")
        size = len(notice.words.split())
        assert {0, size, 2 * size} <= {first for label, first, *_ in matches if label == notice.label}, notice
