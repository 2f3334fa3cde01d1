"""Training-data operators against plain versions of the same rules, on small invented texts."""

import base64
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken

from dimflow.llm import byte_pair, decontamination, license_scan, near_duplicates, page_text, quality_model, quality_rules, repeated_text, toxicity, warc
from dimflow.llm.suffix_array import suffix_array

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, digest string, bands string"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def prose(seed: int, words: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randint(2, 8))) for _ in range(words)]


BASE = prose(1, 200)
PASSAGE = " ".join(prose(2, 60))
ITEM = " ".join(prose(3, 25))
NEAR = BASE[:100] + ["changed"] + BASE[101:]
TEXTS = [
    " ".join(BASE),
    " ".join(BASE),
    " ".join(NEAR),
    None,
    "",
    "one two",
    f"{' '.join(prose(4, 50))} {PASSAGE} {' '.join(prose(5, 50))}",
    f"{' '.join(prose(6, 50))} {PASSAGE} {' '.join(prose(7, 50))}",
    f"{' '.join(prose(8, 3000))} {ITEM} {' '.join(prose(9, 3000))}",
    "don't  we'll\t\n x 12 ½ é日本 'S 're    !!" + " " * 40 + "end",
    "ab" * 200,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with null values and with columns named like those that the operators make."""
    rows = [(i, t, "en" if i % 2 else None, None, None, "x", "y", "z") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def test_suffix_array_sorts_suffixes():
    pick = random.Random(0)
    for text in [b"", b"a", b"banana", b"aaaa", *(bytes(pick.choices(b"ab\xff", k=pick.randint(2, 60))) for _ in range(300))]:
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("crowded", [repeated_text.CROWDED, 1])
def test_repeated_strings_go_as_in_a_scan(docs, monkeypatch, crowded):
    monkeypatch.setattr(repeated_text, "CROWDED", crowded)
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            if (window := data[start : start + 100]) in seen:
                gone[start : start + 100] = True
            seen.add(window)
        expected[i] = (len(data), int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes())
    found = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeated_text.remove_repeats(docs).collect()}
    assert found == expected
    assert repeated_text.drop_repeats(docs).columns == docs.columns


def test_a_passage_with_many_contexts_is_cut_without_a_row_per_window(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "CROWDED", 3)
    texts = [f"{' '.join(prose(100 + i % 7, 30))}{i} {PASSAGE} {i}{' '.join(prose(200 + i % 5, 30))}" for i in range(40)]
    cut = repeated_text.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    seen = set()
    for i, row in enumerate(sorted(cut.collect(), key=lambda r: r.doc_id)):
        data = texts[i].encode()
        windows = [data[at : at + 100] for at in range(len(data) - 99)]
        gone = {at + k for at, window in enumerate(windows) if window in seen for k in range(100)}
        assert bytes(row.kept) == bytes(b for at, b in enumerate(data) if at not in gone)
        seen.update(windows)
    # Texts and stretches are shuffled once each, and no join is made on windows.
    plan = cut._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan and "window#" not in plan


def test_near_duplicates_form_classes(docs):
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {i: {1: 0, 2: 0, 4: 3}.get(i, i) for i in range(len(TEXTS))}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 3, *range(5, len(TEXTS))]


def test_texts_linked_to_few_of_a_large_group_join_them(spark):
    # Made-up words: 500 variants of one text, all too far apart to be linked, and two that are linked with each other only.
    def variant(name, slots):
        return " ".join(f"{name}x{k}" if k % 5 == 4 and k // 5 in slots else f"w{k}" for k in range(394))

    curves = [[13 * x + (k % 13 + k // 13 % 13 * x + k // 169 * x * x) % 13 for x in range(6)] for k in range(500)]
    texts = [variant(f"v{k}", slots) for k, slots in enumerate(curves)] + [variant("left", range(4)), variant("right", range(13, 17))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table).collect()}
    assert found == {k: min(k, 500) for k in range(502)}


def test_signatures_agree_as_often_as_multisets_overlap():
    left, right = np.arange(300, dtype=np.uint64), np.arange(60, 360, dtype=np.uint64)
    left, right = np.append(left, np.repeat(left[100:150], 3)), np.append(right, np.repeat(right[40:90], 3))
    rows = np.repeat([0, 1], [len(left), len(right)])
    a, b = near_duplicates.signatures(np.append(left, right), rows, 2, 4000)
    assert abs((a == b).mean() - near_duplicates.multiset_similarity(near_duplicates.multiset(left), near_duplicates.multiset(right))) < 0.04


def test_benchmark_items_are_found_in_long_documents(spark, docs):
    items = spark.createDataFrame([(7, ITEM.upper()), (8, "too short"), (9, None), (7, ITEM.upper())], "item_id bigint, text string")
    assert [tuple(r) for r in decontamination.find_leaks(docs, items).collect()] == [(8, 7, 1.0)]
    assert decontamination.drop_leaked(docs, items).count() == len(TEXTS) - 1


def test_tokens_equal_those_of_the_public_library(spark, docs):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    lines = byte_pair.load_vocabulary(path)
    public = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(r) for t, r in map(str.split, lines)}, special_tokens={})
    rows = byte_pair.decode(byte_pair.encode(docs, lines), lines).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == public.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    at_once = byte_pair.encode(docs, lines, with_decoded=True).collect()
    assert [(r.doc_id, r.token_ids, r.decoded) for r in at_once] == [(r.doc_id, r.token_ids, r.decoded) for r in rows]


def test_rules_count_words_lines_and_repeats(spark):
    text = "a b c d e x\na b c d e y\n\na b c d e y\n #|"
    rows = spark.createDataFrame([(1, text, "en"), (2, None, None), (3, " ".join(BASE), "en")], "doc_id int, text string, lang string")
    found = {r.doc_id: r for r in quality_rules.judge(rows).collect()}
    assert tuple(found[1])[1:7] == (19, 20, 2, 1, 17, True)
    assert tuple(found[2])[1:7] == (0, 0, 0, 0, 0, True)
    assert not found[3].base_failed and found[3].kept


def test_rules_reject_long_texts_without_common_words(spark):
    # Made-up texts: twenty with common words, and one of fragments.
    texts = [" ".join(f"the n{i}x{k} of m{i}x{k} p{i}x{k} q{i}x{k}" for k in range(30)) for i in range(20)]
    texts.append(" | ".join(f"part{k} item{k}" for k in range(60)))
    table = spark.createDataFrame([(i, text, "en") for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality_rules.judge(table).collect() if r.word_distance > quality_rules.MOST_WORD_DISTANCE and not r.kept} == {20}


def test_toxic_words_are_learned_and_located(spark):
    # Invented mild insults stand for toxic wording.
    texts = [" ".join(prose(i, 30)) + (". You are a zounderkite. " if i % 4 == 0 else ". ") + " ".join(prose(i + 999, 9)) for i in range(400)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id int, toxic int")
    scored = toxicity.score(rows, toxicity.fit(rows, labels)).where("doc_id >= 300").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scored)
    assert all("zounderkite" in texts[r.doc_id][s.start : s.end] for r in scored for s in r.sentences)


def test_quality_views_teach_each_other(spark):
    poor = lambda i: i % 3 == 0
    rows = [(i, "$# 12 $# 99 | " * 9 if poor(i) else " ".join(prose(i, 60)), "en", "shop" if poor(i) else "press", 100) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, n_chars int")
    labels = spark.createDataFrame([(i, int(not poor(i))) for i in range(120)], "doc_id int, quality int")
    scored = quality_model.score(docs, quality_model.fit(docs, labels)).collect()
    assert all((r.quality_score < 0.5) == poor(r.doc_id) for r in scored)


def test_pages_keep_the_article_only(spark):
    page = "<html><head><title>t</title></head><body><nav>menu</nav><article><h1>Head &amp; more</h1><p>First\n <b>par</b>t.</p><script>x<1</script><div class='comments'>me</div></article><footer>end</footer></body></html>"
    rows = [(i, "https://a.example/x", page) for i in range(4)] + [(4, None, None), (5, "not a url", "")]
    found = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found == {**dict.fromkeys(range(4), "Head & more First part."), 4: "", 5: ""}


def test_archives_return_every_page(spark, tmp_path):
    pages = [(3, "u", "same"), (1, "v\r\nw", "same"), (2, None, None), (4, "x", "é" * 10)]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    archives = warc.write_archives(frame, str(tmp_path / "archives"), "2024-01-01T00:00:00Z")
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    found = {(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in warc.read_archives(archives).collect()}
    assert found == {(i, "revisit" if i == 3 else "response", 1 if i == 3 else None, len((h or "").encode()), digest(h)) for i, _, h in pages}


def test_licence_notices_are_named_with_their_differences(spark):
    text = "Some text\nReleased under the MIT License.\nLicensed under CC BY 4.0.\nThe licence to fish was expensive this year, he said."
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id int, text string")
    assert Counter((r.doc_id, r.line, r.license) for r in license_scan.find_licenses(rows).collect()) == {(1, 1, "MIT"): 1, (1, 2, "CC-BY-4.0"): 1}


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    results = [
        near_duplicates.near_duplicate_classes(none),
        repeated_text.remove_repeats(none),
        decontamination.find_leaks(none, items),
        quality_rules.judge(none),
        license_scan.find_licenses(none),
        toxicity.score(none, toxicity.fit(none, labels)),
        quality_model.score(none, quality_model.fit(none, labels)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_classes_that_meet_often_are_compared_once(spark):
    sketches = spark.createDataFrame([(1, [1] * 100), (2, [1] * 100), (3, [1] * 90 + [2] * 10), (4, [3] * 100)], "id bigint, sketch array<tinyint>")
    pairs = spark.createDataFrame([(1, 3, 1, 3), (2, 3, 1, 3), (1, 4, 1, 4), (1, 2, 5, 6)], "u bigint, v bigint, low bigint, high bigint")
    assert sorted(map(tuple, near_duplicates._likely(pairs, sketches).collect())) == [(1, 2), (2, 3)]


def test_both_texts_of_a_pair_come_from_one_pass(spark):
    pairs = spark.createDataFrame([(1, 9), (2, 9), (3, 9)], "u bigint, v bigint")
    read = near_duplicates._hubs_and_partners(pairs)
    assert sorted((r.hub, r.place, r.id) for r in read.collect()) == [(9, 0, 9), (9, 1, 1), (9, 1, 2), (9, 1, 3)]
    assert read._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 2
