"""Word hashing, near duplicates and decontamination against brute force."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from mobiflow.llm import decontamination, jaccard_join
from mobiflow.llm.membership import BITS, key_bitmap, may_hold
from mobiflow.llm.words import ALPHANUMERIC, NOT_SPACE, split_words

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def test_words_match_the_patterns(odd):
    texts = [r.text for r in odd.collect()] + ["A-b cé\x0bD", "Éa ÉA"]
    for mask, pattern in ((NOT_SPACE, r"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        found, hashes = split_words(pa.array(texts), mask), {}
        for k, text in enumerate(texts):
            words = re.findall(pattern, (text or "").translate(LOWER))
            own = found.hashes[found.first[k] : found.first[k + 1]]
            assert len(own) == len(words)
            assert all(hashes.setdefault(w, h) == h for w, h in zip(words, own))
        assert len(set(hashes.values())) == len(hashes)


def _groups(texts, percent=75):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in texts}
    changed = True
    links = [(a, b) for a in texts for b in texts if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= (root[a], root[b]) != (low, low)
            root[a] = root[b] = low
    return {i: (len(sets[i]), root[i]) for i in texts}


def test_near_duplicates_equal_all_pairs(spark, odd):
    draw = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    base = draw.choices(words, k=60)
    texts = {r.doc_id: r.text for r in odd.collect()}
    # One large family with zero to five changed words, a shared passage, exact copies and short texts.
    for i in range(100, 330):
        copy = list(base)
        for _ in range(draw.randint(0, 5)):
            copy[draw.randrange(60)] = draw.choice(words)
        texts[i] = " ".join(copy[: draw.choice([60, 60, 55, 48])])
    for i in range(400, 440):
        texts[i] = " ".join(base[:12] + draw.choices(words, k=draw.choice([3, 14, 40])))
    texts |= {500 + i: texts[100 + i].upper() for i in range(5)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(rows).collect()}
    assert found == _groups(texts)
    kept = {r.doc_id for r in jaccard_join.keep_one_per_group(rows).collect()}
    assert kept == {i for i, (_, component) in found.items() if i == component}


def test_only_texts_with_many_repeated_shingles_are_matched_in_full(spark):
    """Texts that share one passage drop out early, those near the threshold stay."""
    passage = [f"common{i}" for i in range(12)]
    texts = [passage + [f"own{k}-{i}" for i in range(200)] for k in range(30)]
    # 150 of the 194 shingles are common to both, 77 %.
    texts += [[f"near{i}" for i in range(154)] + [f"end{k}-{i}" for i in range(22)] for k in range(2)]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = jaccard_join.shingle_sets(rows).selectExpr("doc_id", "set_id", "n_shingles n", "1 copies")
    assert {r.doc_id for r in jaccard_join.sets_to_match(rows, sets).collect()} == {30, 31}
    assert {r.component_id for r in jaccard_join.near_duplicates(rows).where("doc_id >= 30").collect()} == {30}


def test_bitmap_passes_every_key_it_holds(spark):
    keys = [0, 1, -1, 32_767, 32_768, BITS - 1, 2**63 - 1, -(2**63)]
    bitmap = key_bitmap(spark.createDataFrame([(k,) for k in [*keys, None]], "key long"), "key")
    assert may_hold(bitmap, np.array(keys)).all()
    assert not may_hold(bitmap, np.array([2, 32_766, 32_769, BITS - 2])).any()


def test_near_duplicates_of_nothing(no_documents):
    assert jaccard_join.near_duplicates(no_documents).count() == 0


@pytest.mark.parametrize("block", [16, 60, decontamination.BLOCK_WORDS])
def test_contamination_equals_window_search(spark, odd, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
    draw = random.Random(5)
    words = ["a", "b", "c", "d", "e"]
    items = {i: " ".join(draw.choices(words, k=draw.choice([3, 9, 10, 14, 30]))) for i in range(12)} | {90: None, 91: "-"}
    texts = {r.doc_id: r.text for r in odd.collect()}
    for i in range(100, 140):
        parts = [" ".join(draw.choices(words, k=15)), draw.choice([x for x in items.values() if x]), "zz, b"]
        texts[i] = ". ".join(draw.sample(parts, 3))
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    tests = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_contamination(documents, tests).collect()}
    reported = {r.doc_id: r for r in decontamination.contamination_report(documents, tests).collect()}

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    for i, text in texts.items():
        own, names = split(text), set()
        hit = np.zeros(len(own), bool)
        for name, item in items.items():
            tested = split(item)
            size = min(10, len(tested))
            for j in range(len(tested) - size + 1 if size else 0):
                for k in range(len(own) - size + 1):
                    if own[k : k + size] == tested[j : j + size]:
                        hit[k : k + size] = True
                        names.add(str(name))
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(own), hit.sum(), sorted(names)), text
        ids = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert (reported[i].n_items, reported[i].items_sha256, reported[i].contaminated) == (len(names), ids, hit.any())


def test_items_without_an_id_are_found(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    own = "kept words before it and many more of them, so that they outnumber the others"
    tests = spark.createDataFrame([(None, passage), (3, "red green blue")], "item_id long, text string")
    documents = spark.createDataFrame([(1, f"{own} {passage}"), (2, f"{own} red green blue {passage}")], "doc_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_contamination(documents, tests).collect()}
    assert (found[1].n_hit, found[1]["items"], len(found[1].span_starts)) == (11, [], 1)
    assert (found[2].n_hit, found[2]["items"]) == (14, ["3"])
    cleaned = decontamination.remove_contamination(documents, tests).collect()
    assert [r.text.strip() for r in cleaned if r.doc_id == 1] == [own]


@pytest.mark.parametrize("block", [5, decontamination.BLOCK_WORDS])
def test_contaminated_spans_are_cut(spark, odd, no_documents, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
    passage = "one two three four five six seven eight nine ten eleven"
    tests = spark.createDataFrame([(1, passage)], "item_id long, text string")
    own = "kept words before it, more of them and even more than those which follow "
    rows = [(50, f"{own}<{passage.upper()}> après"), (51, passage)]
    documents = odd.unionByName(spark.createDataFrame(rows, "doc_id long, text string"), allowMissingColumns=True)
    cleaned = {r.doc_id: r.text for r in decontamination.remove_contamination(documents, tests).collect()}
    assert cleaned == {r.doc_id: r.text for r in odd.collect()} | {50: f"{own}<> après"}
    assert decontamination.remove_contamination(odd, tests.where("false")).count() == odd.count()
    assert decontamination.remove_contamination(no_documents, tests).count() == 0
    assert decontamination.contamination_report(no_documents, tests).count() == 0
