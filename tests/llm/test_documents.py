"""Each document operator against a brute-force version, on odd texts."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from hostalerts.llm import bpe, packing
from hostalerts.llm.exact_dedup import drop_exact_copies, exact_groups
from hostalerts.llm.near_dedup import drop_near_copies, near_groups
from hostalerts.llm.repeated_spans import cut_repeats, repeated_spans

SCHEMA = "doc_id long, text string, name string, bands string"


def made_up_texts(seed: int, count: int = 120) -> list[tuple]:
    """Random prose with exact copies, near copies, shared passages and odd rows."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice(["tion", "the", "ß", "an", "É", "or"]) for _ in range(draw.randint(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(40) for _ in range(4)]
    texts = [None, "", " \n", "one", "two words", "-" * 3000, "ab" * 900, prose(6000)]
    while len(texts) < count:
        kind = draw.random()
        if kind < 0.2:
            words = draw.choice([t for t in texts if t]).split(" ")
            for _ in range(draw.randint(0, 3)):
                words[draw.randrange(len(words))] = word()
            texts.append(" ".join(words))
        elif kind < 0.3:
            texts.append((draw.choice([t for t in texts if t])).replace(" ", "\n "))
        elif kind < 0.5:
            texts.append(prose(draw.randint(0, 60)) + draw.choice(passages) + prose(draw.randint(0, 60)))
        else:
            texts.append(prose(draw.randint(1, 300)))
    order = list(range(count))
    draw.shuffle(order)
    return [(i, texts[i], "x", None) for i in order]


@pytest.fixture(scope="module", params=[1, 2])
def rows(request):
    return made_up_texts(request.param)


def test_exact_groups_equal_grouping_by_bare_text(spark, rows):
    bare = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    want = {}
    for doc, text, *_ in rows:
        same = [(-len(t or ""), d) for d, t, *_ in rows if bare(t) == bare(text)]
        want[doc] = (min(same)[1], len(same), hashlib.sha256(bare(text).encode()).hexdigest())
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = exact_groups(docs, block_chars=64).collect()
    assert {r["_id"]: (r["keep_id"], r["group_size"], r["text_sha256"]) for r in found} == want
    assert all(r["kept"] == (r["_id"] == r["keep_id"]) for r in found)
    assert sorted(r["doc_id"] for r in drop_exact_copies(docs).collect()) == sorted({k for k, _, _ in want.values()})


def shingles(text):
    words = [w.lower() if w.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_groups_equal_components_of_all_pairs(spark, rows):
    sets = {doc: shingles(text) for doc, text, *_ in rows}
    home = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(home[a], home[b]), min(home[a], home[b])
                home = {k: new if v == old else v for k, v in home.items()}
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r["_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_groups(docs).collect()}
    assert found == {d: (len(sets[d]), home[d], home[d] == d) for d in sets}


def test_links_between_nodes_that_are_never_first_are_found(spark):
    """Made-up texts, each close to the first but linked only with a later one."""
    base = [f"w{i}" for i in range(400)]

    def changed(places):
        return " ".join(f"x{i}" if i in places else w for i, w in enumerate(base))

    rows = [(0, " ".join(base), "x", None)]
    for group in range(12):
        places = {group * 7 + 30 * step for step in range(10)}  # 0.77 of the first text's shingles
        rows += [(2 * group + 1, changed(places), "x", None), (2 * group + 2, changed(places | {399 - group}), "x", None)]
    found = {r["_id"]: r["component_id"] for r in near_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: i - (i > 0 and i % 2 == 0) for i in range(25)}


def cut_by_hand(rows, size=100):
    seen, want = set(), {}
    for doc, text, *_ in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - size + 1):
            part = data[at : at + size]
            if part in seen:
                gone[at : at + size] = True
            seen.add(part)
        edges = np.diff(np.concatenate([[0], gone.astype(int)]))
        want[doc] = (len(data), int(gone.sum()), int((edges == 1).sum()), bytes(np.frombuffer(data, np.uint8)[~gone]))
    return want


@pytest.mark.parametrize("batches", [1, 4])
def test_repeated_spans_equal_a_scan_of_all_strings(spark, rows, batches):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = repeated_spans(docs, batches=batches).collect()
    assert {r["_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept_bytes"])) for r in found} == cut_by_hand(rows)


def test_tokens_equal_the_library_and_decode_to_the_text(spark, rows):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    odd = ["a  <|endoftext|> b", "\x85a\x1c b", "don't 's  x", " " * 300 + "x", "日本 語", "aaaa" * 2000]
    rows = rows + [(1000 + i, t, "x", None) for i, t in enumerate(odd)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for row in bpe.decode(bpe.encode(docs, file), file).collect():
        assert row["ids"] == library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["decoded"] == (row["text"] or "")


def test_a_long_piece_is_encoded_window_by_window():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        model = bpe.ByteBpe(file.read())
    draw = random.Random(3)
    for _ in range(5):
        piece = "".join(draw.choice("theaondi") for _ in range(6 * model.window)).encode()
        assert list(model.stream_piece(piece)) == model.merge(piece)


def test_ascii_text_splits_by_the_general_rule():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        model = bpe.ByteBpe(file.read())
    draw = random.Random(4)
    for _ in range(3000):
        # Random characters made up for the test, control characters among them.
        text = "".join(draw.choice("ab'strevlmd7_. \t\n\r\x0b\x0c\x00\x1c\x1f\x7f") for _ in range(12))
        assert model.split_ascii(text) == model.split(text)


def test_packing_places_every_id_once_without_gaps(spark, rows):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    pieces = packing.pack(spark.createDataFrame(rows, SCHEMA).repartition(2), file, 2, window=512, with_ids=True).collect()
    ids, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] == len(ids.setdefault(p["doc_id"], []))
        ids[p["doc_id"]] += p["ids"]
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"], p["window"]))
    assert ids == {d: library.encode(t or "", add_special_tokens=False).ids + [2] for d, t, *_ in rows}
    for parts in sequences.values():
        end = 0
        for offset, length, window in sorted(parts):
            assert offset == end
            end += length
        assert end == window <= 512 and window & (window - 1) == 0


def test_odd_tables(spark):
    """Null ids, repeated rows, one id with two texts, and no rows at all."""
    text = " ".join(f"word{i}" for i in range(60))
    odd = spark.createDataFrame([(None, text, "a", "b"), (1, text, "a", "b"), (1, text, "a", "b"), (1, "other", "a", "b"), (2, None, None, None)], SCHEMA)
    assert len(drop_exact_copies(odd).collect()) == 3
    assert drop_near_copies(odd).columns == odd.columns
    texts = {(r["doc_id"], r["text"]) for r in cut_repeats(odd).collect()}
    assert texts == {(None, text), (1, ""), (1, "other"), (2, None)}
    for step in (drop_exact_copies, drop_near_copies, cut_repeats):
        assert step(odd.limit(0)).collect() == []
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        file = os.path.join(os.environ["TOKENIZER_DIR"], name)
        run = (lambda d: bpe.encode(d, file)) if name.startswith("byte") else (lambda d: packing.pack(d, file, 2).where("start = 0"))
        assert run(odd).count() == 5 and run(odd.limit(0)).count() == 0
