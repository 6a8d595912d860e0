"""Conversation repair, packing and whitening against brute force."""

import hashlib
import heapq
import random

import numpy as np
import pyarrow as pa
import pytest

from mobiflow.llm import conversation_repair, packing, whitening
from mobiflow.llm.token_counts import plain_tokenizer


def _cheapest(codes):
    """The first edit string among the cheapest, by searching all states in order of cost."""
    heap, seen = [(0, "", 0, 0)], set()
    while heap:
        cost, edits, i, state = heapq.heappop(heap)
        if i == len(codes) and state in (0, 3):
            return cost, edits
        if (i, state) in seen:
            continue
        seen.add((i, state))
        due = 3 if state == 2 else 2
        heapq.heappush(heap, (cost + 5, edits + "I", i, due))
        if i < len(codes):
            fault, role = divmod(codes[i], 4)
            heapq.heappush(heap, (cost + 2, edits + "D", i + 1, state))
            if fault in (0, 3):
                extra = 5 if fault else 0
                heapq.heappush(heap, (cost + extra + 1, edits + "R", i + 1, due))
                if role == due or (role == 1 and state == 0):
                    heapq.heappush(heap, (cost + extra, edits + "K", i + 1, role))


@pytest.mark.parametrize("segment", [1, 3, conversation_repair.SEGMENT])
def test_repairs_are_the_first_of_the_cheapest(segment):
    draw = random.Random(2)
    for _ in range(1500):
        codes = bytes(4 * draw.choice([0, 0, 0, 1, 2, 3]) + draw.choice([0, 1, 2, 3, 2, 3]) for _ in range(draw.randint(0, 14)))
        assert conversation_repair.cheapest_repair(codes, segment) == _cheapest(codes)


def test_conversations_are_repaired(spark):
    # Chat turns made up for the test.
    turns = [
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hello?"), (1, 4, "assistant", "Hi."), (1, 4, "assistant", "Hi."),
        (2, 1, "user", "And"), (2, 2, "user", "One?"), (2, 3, "assistant", " \t"), (2, None, None, None),
        (4, 7, "user", "Why?"), (4, 8, "user", "Because."), (5, 1, "assistant", "Yes."),
    ]
    rows = spark.createDataFrame([(*r, "clash") for r in turns], "conv_id long, turn long, role string, text string, code string")
    every = rows.select("conv_id").union(spark.createDataFrame([(3,)], "conv_id long"))
    found = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_report(rows, every).collect()}
    kept = {1: "system:Be kind.\nuser:Hello?\nassistant:Hi.", 2: "", 3: "", 4: "user:Why?\nassistant:Because.", 5: ""}
    digests = {k: hashlib.sha256(text.encode()).hexdigest() for k, text in kept.items()}
    assert found == {
        1: (1, 0, 1, 0, 1, 2, "KKKD", digests[1]),
        2: (0, 2, 0, 1, 2, 8, "DDDD", digests[2]),
        3: (0, 0, 0, 0, 0, 0, "", digests[3]),
        4: (0, 0, 0, 0, 1, 1, "KR", digests[4]),
        5: (0, 0, 0, 0, 0, 2, "D", digests[5]),
    }
    repaired = conversation_repair.repair_conversations(rows).orderBy("conv_id", "place").collect()
    assert ["\n".join(f"{r.role}:{r.text}" for r in repaired if r.conv_id == k) for k in kept] == list(kept.values())
    assert conversation_repair.repair_report(rows.where("false"), rows.where("false")).count() == 0


def test_long_conversations_stay_whole(spark):
    draw = random.Random(4)
    # One conversation of made-up turns that spans many segments and batches.
    turns = [(7, i, draw.choice(["user", "assistant"]), f"Turn {i}" + draw.choice([".", ".", ""])) for i in range(3000)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    (row,) = conversation_repair.repair_report(rows, rows).collect()
    codes = bytes(4 * (0 if text.endswith(".") else 3) + (2 if role == "user" else 3) for _, _, role, text in turns)
    assert (row.cost, row.audit) == _cheapest(codes)


def test_windows_are_full_and_hold_each_token_once():
    draw = random.Random(5)
    for _ in range(300):
        lengths = [draw.choice([0, 1, 1, 2, 3, 7, 8, 9, 17, 30]) for _ in range(draw.randint(0, 40))]
        windows = packing.pack(lengths, 8)
        held = sorted((p.doc, p.start + k) for window in windows for p in window for k in range(p.length))
        assert held == [(doc, k) for doc, length in enumerate(lengths) for k in range(length)]
        sizes = [sum(p.length for p in window) for window in windows]
        assert sizes == sorted(sizes, reverse=True) and len([n for n in sizes if n < 8]) == len({n for n in sizes if n < 8} & {1, 2, 4})


def test_documents_take_the_tightest_window():
    tree = packing.OpenWindows(100)
    capacities = random.Random(6).choices(range(1, 101), k=60)
    for window, capacity in enumerate(capacities):
        tree.add(window, capacity)
    for need in random.Random(7).choices(range(1, 101), k=80):
        fitting = [c for c in capacities if c >= need]
        found = tree.take(need)
        assert (found and found[1]) == (min(fitting) if fitting else None)
        if found:
            capacities.remove(found[1])


def test_packed_ids_are_those_of_the_library(spark, odd, no_documents, definitions, monkeypatch):
    definition = definitions("word_bpe_49k.json")
    tokenizer = plain_tokenizer(definition)
    draw = random.Random(9)
    pool = [*"aAbÉß'’sStT01² \t\n\x0b\x1c\x85　Σİǅﬁ日,.!?-<", "'s ", "<|endoftext|>", " the ", "가"]
    extra = [(100 + i, "".join(draw.choices(pool, k=draw.randint(0, 40)))) for i in range(2000)]
    documents = odd.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    pieces = packing.pack_documents(documents, definition).collect()
    for doc_id, text in [(r.doc_id, r.text) for r in documents.collect()]:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = [i for p in own for i in p.ids]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert {p.doc_tokens for p in own} == {len(ids)}
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n <= 4096 and n & (n - 1) == 0 for n in sequences.values())
    assert packing.packing_report(no_documents, definition).count() == 0
    words = packing.WordIds(tokenizer, 2)
    monkeypatch.setattr(packing, "KNOWN_WORDS", 3)
    for text in ("one two three four", "two six"):
        assert words.encode(pa.array([text]))[0].tolist() == [*tokenizer.encode(text).ids, 2]


@pytest.mark.parametrize(
    "values", [np.arange(1, 31) / 7, [5, 5, 5, 3, 3 + 1e-9, 3 + 2e-9, 1, 1e-3], [1.0] * 9, [2.0, 1.0, 0.0, 0.0], 1 + 1e-12 * np.arange(12)]
)
def test_eigenvectors_reach_extended_precision(values):
    count, wide = len(values), np.longdouble
    turned = np.linalg.qr(np.random.default_rng(3).normal(size=(count, count)))[0].astype(wide)
    for _ in range(4):
        turned = turned + turned @ ((np.eye(count, dtype=wide) - turned.T @ turned) / 2)
    matrix = (turned * np.array(values, wide)) @ turned.T
    found, vectors = whitening.eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(found - np.sort(np.array(values, wide))[::-1]).max() < 1e-17 * count
    assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-17 * count


def test_whitened_vectors_equal_a_direct_solution(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(300, 6)) * [3, 2, 1.5, 1, 0.5, 0.2] + 1000
    vectors[250:] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    bad = [(900, None), (901, []), (902, [float("nan")] * 6), (903, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (904, [1.0, 2.0])]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>").repartition(3)
    found = whitening.whitening_report(table, 4).orderBy("vec_id", "component").toPandas()
    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / 300)
    want = centred @ directions[:, :1:-1] / np.sqrt(values[:1:-1])
    got = found["whitened"].to_numpy().reshape(300, 4)
    assert np.allclose(got * np.sign((got * want).sum(0)), want, atol=1e-9)
    assert found["deviation"].tolist() == np.repeat(((300 * x - x.sum(0)) ** 2).sum(1), 4).tolist()
    assert np.allclose(found["explained"][:4], values[:1:-1] / values.sum()) and found["identity_error"].max() < 1e-9
    same = whitening.whitening_report(table.where("vec_id >= 250 and vec_id < 300"), 4)
    assert same.where("whitened is null and deviation = 0").count() == 200
    assert whitening.whitening_report(table.where("false")).count() == 0
