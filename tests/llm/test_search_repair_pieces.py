"""Ranked search, conversation repair and SentencePiece ids against brute force and the library."""

import itertools
import math
import os
import random
import re

import pytest

from tidemark.llm import lexical_search, pieces, queries, turn_repair

PIECE_FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), queries.PIECES)

# ------------------------------------------------------------ ranked search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return TERM.findall(lowered)


def brute_search(docs, items, k=10):
    bags = [(doc, terms(text)) for doc, text in docs if terms(text)]
    n_docs, length = len(bags), sum(len(words) for _, words in bags)
    out = {}
    for item, text in items:
        scored = []
        for doc, words in bags:
            m = 100 - 90 + (90 * len(words) * n_docs) // length
            score = 0
            for t in set(terms(text)):
                tf = words.count(t)
                df = sum(t in w for _, w in bags)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * ((1000000000 * tf) // (1000 * tf + 8 * m))
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        out[item] = [(doc, -score) for score, _, _, doc in sorted(scored, key=lambda s: s[:3])[:k]]
    return {item: found for item, found in out.items() if found}


def test_search_equals_scoring_every_document(spark, monkeypatch):
    # Small trees, so that several are built and pruned.
    monkeypatch.setattr(lexical_search, "LEAF", 2)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(30)] + ["Été", "ÉTÉ", "日本", "A1"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i, " ".join(rng.choices(vocabulary, weights, k=rng.randrange(1, 60)))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "?!"), (None, "w1 w2 w3"), (1003, docs[5][1]), (1004, docs[5][1]), (1005, "w29 " * 5000)]
    items = [(i, ", ".join(rng.choices(vocabulary, k=rng.randrange(1, 9)))) for i in range(25)]
    items += [(100, None), (101, "..."), (102, "nowhere"), (3, items[3][1])]
    docs_table = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, item string").repartition(3)
    found = lexical_search.best_documents(docs_table, spark.createDataFrame(items, "item_id long, text string"))
    got = {}
    for row in sorted(found.collect(), key=lambda r: (r.item_id, r.rank)):
        got.setdefault(row.item_id, []).append((row.doc_id, row.score))
        assert row.rank == len(got[row.item_id])
    assert got == brute_search(docs, items)


def test_search_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one word")], "item_id long, text string")
    assert lexical_search.best_documents(none, items).collect() == []
    docs = spark.createDataFrame([(1, "one word")], "doc_id long, text string")
    assert lexical_search.best_documents(docs, items.limit(0)).collect() == []


# ------------------------------------------------------ conversation repair


def brute_repair(roles, faults):
    """Every way to edit a few rows, with up to two inserted turns before each and at the end."""
    best = None
    places = [[inserts + letter for inserts in ("", "I", "II") for letter in "DKR"] for _ in roles] + [["", "I", "II"]]
    for choice in itertools.product(*places):
        audit, options, cost = "".join(choice), [""], 0
        row = 0
        for letter in audit:
            if letter == "I":
                options, cost = [o + r for o in options for r in "ua"], cost + 5
                continue
            role, fault = roles[row], faults[row]
            row += 1
            if letter == "D":
                cost += 2
                continue
            if fault in "bd":
                break
            cost += (letter == "R") + 5 * (fault == "t")
            options = [o + r for o in options for r in (role if letter == "K" else "ua")]
        else:
            if any(re.fullmatch("(s?(ua)+)?", o) for o in options):
                best = min(best or (cost, audit), (cost, audit))
    return best


def test_cheapest_edits_equal_brute_force(monkeypatch):
    rng = random.Random(8)
    for block in (64, 2):
        monkeypatch.setattr(turn_repair, "BLOCK_ROWS", block)
        for _ in range(150):
            n = rng.randrange(4)
            roles = "".join(rng.choice("uuaas x") for _ in range(n))
            faults = "".join(rng.choice("....tbd") for _ in range(n))
            assert turn_repair.cheapest_edits(roles, faults) == brute_repair(roles, faults), (roles, faults)


def test_long_conversations_are_cut_into_blocks(monkeypatch):
    rng = random.Random(4)
    roles = "".join(rng.choice("uuaas ") for _ in range(3000))
    faults = "".join(rng.choice("......tbd") for _ in range(3000))
    short = turn_repair.cheapest_edits(roles, faults)
    monkeypatch.setattr(turn_repair, "BLOCK_ROWS", 4000)
    assert turn_repair.cheapest_edits(roles, faults) == short


def test_repaired_conversations(spark):
    # Made-up conversations with faults of every kind.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "assistant", "cut off"), (2, 4, "user", " \t"),
        (3, None, None, None), (3, 5, "assistant", "Alone!"),
        (None, 1, "user", "No id."), (None, 2, "assistant", "Yes."),
    ]
    chats = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, rows int")
    got = {r.conv_id: r for r in turn_repair.repair_conversations(chats).collect()}
    told = {k: [tuple(t) for t in r.repaired] for k, r in got.items()}
    assert told[1] == [("system", "Be brief."), ("user", "Hi."), ("assistant", "Hello.")]
    assert (got[1].cost, got[1].audit, got[1].illegal, got[1].gaps) == (0, "KKK", 0, 0)
    # Deleting everything costs 8; keeping question and cut-off answer costs 9.
    assert (got[2].blank, got[2].duplicate, got[2].truncated, got[2].illegal, got[2].gaps) == (1, 1, 1, 1, 2)
    assert (got[2].cost, got[2].audit, told[2]) == (8, "DDDD", [])
    assert (got[3].blank, got[3].gaps, got[3].illegal, got[3].cost, got[3].audit) == (1, 0, 1, 4, "DD")
    assert got[None].audit == "KK"
    assert turn_repair.repair_conversations(chats.limit(0)).collect() == []


def test_repair_report_keeps_conversations_without_rows(spark):
    chats = spark.createDataFrame([(1, 0, "user", "Hi.")], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(1,), (2,), (2,)], "conv_id long")
    rows = {r.conv_id: r for r in queries.repair_digests(chats, ids).collect()}
    assert sorted(rows) == [1, 2]
    assert rows[2].audit == "" and rows[2].cost == 0 and rows[2].repaired_sha256 == rows[1].repaired_sha256


# ------------------------------------------------------ SentencePiece ids


@pytest.fixture(scope="module")
def models():
    from sentencepiece import SentencePieceProcessor

    return pieces.PieceModel(PIECE_FILE, remembered_chars=2_000), SentencePieceProcessor(model_file=PIECE_FILE)


def test_ids_equal_the_library(models):
    ours, library = models
    rng = random.Random(2)
    vocabulary = [p.replace(pieces.SPACE, " ") for p in ours.ids]
    signs = [*"aeinst .,\n\t-=_/*#(", "é", "é", "日", "😀", "\x00", "▁", "﷽", "​"]
    texts = ["", " ", "<s>", "<0x0A>", *(f"a{' ' * n}b{' ' * n}\n{' ' * n}" for n in range(40))]
    texts += ["".join(rng.choice(vocabulary) for _ in range(rng.randrange(9))) for _ in range(3000)]
    texts += ["".join(rng.choice(signs) for _ in range(rng.randrange(40))) for _ in range(3000)]
    texts += [rng.choice(signs) * rng.randrange(200) + rng.choice(vocabulary) for _ in range(500)]
    for text in texts:
        ids = ours.encode(text)
        assert ids.tolist() == library.encode(text), text
        assert ours.decode(ids) == library.decode(ids.tolist())


def test_seams_equal_merging_anew(models):
    ours, _ = models
    rng = random.Random(6)
    known = list(ours.edges)
    for _ in range(20000):
        left, right = rng.choice(known), rng.choice(known)
        assert ours._stay_apart(left, right) == (ours._merge(left + right)[0] == [left, right])


def test_long_texts_without_spaces(models):
    """Quadratic time would take minutes here."""
    import time

    ours, library = models
    for sign in ("ab", "=", "日本", "\x00"):
        text = sign * 100_000
        begin = time.process_time()
        ids = ours.encode(text)
        assert time.process_time() - begin < 20
        assert ids.tolist() == library.encode(text)


def test_encoded_documents(spark):
    texts = [(1, "Round trip, größer.\n"), (2, None), (3, ""), (3, " two  spaces"), (None, "▁")]
    rows = spark.createDataFrame([(*t, 0) for t in texts], "doc_id long, text string, ids int")
    got = pieces.encode_documents(rows, PIECE_FILE, with_decoded=True, rows_at_once=2).collect()
    assert sorted((str(r.doc_id), r.decoded) for r in got) == sorted((str(i), (t or "").replace("▁", " ")) for i, t in texts)
    assert {r.doc_id: len(r.ids) for r in got}[2] == 0
    assert pieces.encode_documents(rows.limit(0), PIECE_FILE).collect() == []
