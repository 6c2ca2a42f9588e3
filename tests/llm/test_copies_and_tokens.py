"""Near-duplicates, repeated lines, tokens, archives and page text."""

import base64
import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tabulon.llm import bpe
from tabulon.llm import lines as ln
from tabulon.llm import near_duplicates as nd
from tabulon.llm.blocks import agreeing_members, alike_members
from tabulon.llm.components import connected_components
from tabulon.llm.lines import SHINGLE, SHORTEST, drop_repeated_lines
from tabulon.llm.near_duplicates import near_duplicates
from tabulon.llm.pages import extract_main_text, shared_lines
from tabulon.llm.token_counts import count_document_tokens
from tabulon.llm.warc import archive_round_trip


def sentence(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(["red", "blue", "green", "stone", "river", "cloud", "tree", "road"]) + str(i % 7) for i in range(n))


def test_components_of_chains_and_cycles(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 101), (101, 102), (102, 100), (100, 100), (7, 7), (None, 3), (500, 500)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(31), 0), **dict.fromkeys((100, 101, 102), 100)}


@pytest.mark.parametrize("searches", ["both", "second only"])
def test_near_duplicates_match_brute_force(spark, monkeypatch, searches):
    def second_only(batches, find=nd._bucket_pairs):
        batches = list(batches)
        if batches and "root" in batches[0].schema.names:
            yield from find(iter(batches))

    if searches == "second only":
        monkeypatch.setattr(nd, "_bucket_pairs", second_only)
    base = sentence(1, 120).split()
    rows = [(50 + i, " ".join([*base[:i], "changed", *base[i + 1 :]])) for i in range(0, 100, 9)]
    rows += [(1, sentence(2, 80)), (2, sentence(2, 80).upper()), (3, None), (4, " \t"), (5, "one two"), (6, "one  TWO"), (7, sentence(9, 4000)), (None, "one two"), (1, sentence(2, 80))]
    sets = []
    for _, text in rows:
        tokens = (text or "").lower().split()
        sets.append({tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))} if tokens else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None) for g in group}
    expected = sorted((str(r[0]), len(s), str(least[g] if r[0] is not None else None)) for r, s, g in zip(rows, sets, group, strict=True))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == expected


def test_second_search_brings_all_roots_together(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 3)
    rows = [(1, n, 0 if n < 10 else n) for n in range(18)] + [(2, n, 5) for n in range(4)]
    blocks = {}
    for r in nd._dealt_by_root(spark.createDataFrame(rows, "key long, node long, root long")).collect():
        blocks.setdefault((r.key, r.block), set()).add((r.node, r.root))
    met = {(a[0], b[0]) for (key, _), rows in blocks.items() for a in rows for b in rows if key == 1 and a[1] != b[1]}
    assert met == {(a, b) for _, a, x in rows[:18] for _, b, y in rows[:18] if x != y}
    assert {key for key, _ in blocks} == {1}


def test_open_pairs_are_those_across_roots():
    words = np.arange(1, 400, dtype=np.uint64) * np.uint64(2654435761)
    sets = [words, words[20:], words[40:], words[300:]]
    short = np.stack([np.frombuffer(nd.sketch(nd.mix(x))[2], dtype=np.uint8) for x in sets])
    a, b = nd.open_pairs(short, 0, np.array([7, 7, 8, 9]))
    assert {(min(x), max(x)) for x in zip(a.tolist(), b.tolist(), strict=True)} == {(0, 2), (1, 2)}


def test_first_of_similar_lines_stays(spark):
    line, other = sentence(3, 30), sentence(4, 30)
    rows = [(2, f"{line}\nshort\n{other}", "x"), (1, line[:-6] + "end", "x"), (3, f"short\n{other}\n{other}", "x"), (4, None, "x"), (5, "", "x"), (None, line, "x")]
    found = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, line string")).collect()}
    assert found[1].text == rows[1][1]
    assert found[2].text == f"short\n{other}"
    assert found[3].text == "" and found[3].n_dropped_lines == 3
    assert found[4].text is None and found[5].text == "" and found[None].text == line
    assert {r.line for r in found.values()} == {"x"}


def test_lines_that_differ_in_one_word(spark):
    line = "The committee will publish its final report on the harbour works before the end of next spring."
    docs = spark.createDataFrame([(1, line), (2, line.replace("final", "first"))], "doc_id long, text string")
    assert sorted(r.n_dropped_lines for r in drop_repeated_lines(docs).collect()) == [0, 1]


def test_near_copies_among_lines_of_one_template(spark):
    pick, base, rows = random.Random(8), sentence(5, 60).split(), []
    for i in range(400):
        line = " ".join(f"{pick.randrange(10**5)}" if pick.random() < 0.12 else word for word in base)
        rows += [(i, line), (1000 + i, line + "."), (2000 + i, "!" + line)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).filter("n_dropped_lines = 0").collect()
    runs = [{line[k : k + SHINGLE] for k in range(len(line) - SHINGLE + 1)} for _, line in rows[::3]]
    alone = [i for i, a in enumerate(runs) if not any(100 * len(a & b) >= 75 * len(a | b) for b in runs[:i] + runs[i + 1 :])]
    assert len(alone) > 300
    assert {r.doc_id for r in found if r.doc_id % 1000 in alone} == set(alone)


def test_lines_match_brute_force(spark):
    """Near copies of long lines, equal short ones, blank ones, repeated rows and rows that share a key."""
    pick, kinds = random.Random(11), [sentence(100 + i, 18) for i in range(25)] + ["short", "other", "", " \t"]

    def line():
        text = pick.choice(kinds)
        at = pick.randrange(len(text) or 1)
        return text[:at] + pick.choice("XYZ") + text[at + 1 :] if len(text) > SHORTEST and pick.random() < 0.5 else text

    rows = [(pick.randrange(60), "\n".join(line() for _ in range(pick.randrange(1, 7)))) for _ in range(90)]
    rows += [rows[0], rows[0]]
    places = sorted({(key, text) for key, text in rows}, key=lambda r: (r[0], r[1]))
    every = sorted({part for _, text in rows for part in text.split("\n") if part.strip()})
    runs = [{x[k : k + SHINGLE] for k in range(len(x) - SHINGLE + 1)} if len(x) >= SHORTEST else {x} for x in every]
    group = list(range(len(every)))
    for i, a in enumerate(runs):
        for j, b in enumerate(runs[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    of = dict(zip(every, group, strict=True))
    holders = {}
    for key, text in places:
        for part in text.split("\n"):
            if part.strip():
                holders.setdefault(of[part], {}).setdefault(key, set()).add(text)
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").withColumn("_lines", F.col("doc_id"))).collect()
    assert len(found) == len(rows) and all(r["_lines"] == r.doc_id for r in found)
    left = {}
    for r in found:
        for part in r.text.split("\n"):
            if part.strip():
                left.setdefault(of[part], []).append(r.doc_id)
    assert left.keys() == set(group)
    repeated = rows[0][0]
    for kind, keys in left.items():
        assert set(keys) == {min(holders[kind])} and (len(keys) == 1 or set(keys) == {repeated})


def test_lines_signed_alone_and_together_agree(monkeypatch):
    rng = random.Random(5)
    texts = ["\n".join("".join(rng.choices("abcde fgh", k=rng.choice([0, 3, 39, 40, 41, 300]))) for _ in range(6)) for _ in range(30)]
    texts[3:3] = [None, "", "\n\n", "\ud55c\uae00 " * 30, "x" * 5000]
    alone = [ln._signed(pa.array([text], pa.string()))[0].as_py() for text in texts]
    for size in (1, 500, 1 << 14):
        monkeypatch.setattr(ln, "_CODES", size)
        together = ln._signed(pa.array(texts, pa.string())).to_pylist()
        assert [[(x["line"], x["node"]) for x in row] for row in together] == [[(x["line"], x["node"]) for x in row] for row in alone]
        signed = {x["node"]: x for row in alone for x in row if x["values"]}
        found = [x for row in together for x in row if x["values"]]
        assert sorted(x["node"] for x in found) == sorted(signed)
        assert all((x["values"], x["bits"], x["line_text"]) == tuple(signed[x["node"]][c] for c in ("values", "bits", "line_text")) for x in found)


def test_alike_members_match_brute_force(spark):
    rng = random.Random(6)
    base = [rng.getrandbits(64) for _ in range(5)]
    rows = []
    for node in range(300):
        bits = rng.choice(base) ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(24)))
        rows.append((rng.randrange(8), rng.randrange(2), node, rng.randrange(6), bits - (bits >> 63 << 64)))
    found = alike_members(spark.createDataFrame(rows, "key long, block int, node long, root long, bits long"), 18)
    near = lambda a, b: a[:2] == b[:2] and a[3] != b[3] and bin((a[4] ^ b[4]) & (2**64 - 1)).count("1") <= 18
    assert sorted(r.node for r in found.collect()) == [a[2] for a in rows if any(near(a, b) for b in rows)]


def test_agreeing_members_match_brute_force(spark):
    rng = np.random.default_rng(7)
    base = rng.integers(0, 2**16, (5, 40), dtype=np.uint16)
    rows = []
    for node in range(300):
        values = np.where(rng.random(40) < rng.random(), base[rng.integers(5)], rng.integers(0, 2**16, 40, dtype=np.uint16))
        rows.append((int(rng.integers(8)), int(rng.integers(2)), node, int(rng.integers(6)), values.astype(np.uint16).tobytes()))
    found = agreeing_members(spark.createDataFrame(rows, "key long, block int, node long, root long, values binary"), 20)
    equal = lambda a, b: sum(a[4][i : i + 2] == b[4][i : i + 2] for i in range(0, 80, 2))
    wanted = [a[2] for a in rows if any(a[:2] == b[:2] and a[3] != b[3] and equal(a, b) >= 20 for b in rows)]
    assert 0 < len(wanted) < 300 and sorted(r.node for r in found.collect()) == wanted


def test_lines_that_share_a_bucket_by_chance_are_not_fetched(spark, tmp_path):
    # Three signatures with one band in common and sketches that happen to be equal, and two near copies.
    rng = np.random.default_rng(8)
    values = rng.integers(0, 2**16, (5, 40), dtype=np.uint16)
    values[:3, :4], values[4, :36] = values[0, :4], values[3, :36]
    texts = [sentence(31 + i, 30) for i in range(4)]
    rows = [(i, v.tobytes(), 0, text) for i, (v, text) in enumerate(zip(values, [*texts, texts[3] + "x"], strict=True))]
    signed = spark.createDataFrame(rows, "node long, values binary, bits long, line_text string")
    groups = ln._line_groups(signed, str(tmp_path)).collect()
    assert sorted((r.node, r.root) for r in groups) == [(3, 3), (4, 3)]
    fetched = [r.node for name in ("texts", "open-texts") for r in spark.read.parquet(f"{tmp_path}/{name}").collect()]
    assert sorted(fetched) == [3, 4]


def test_rows_that_share_an_id_keep_their_own_text(spark):
    rows = [(1, sentence(21, 30), 1), (5, sentence(21, 30), 1), (5, sentence(22, 30), 1), (7, sentence(23, 40), 1), (7, sentence(23, 40) + " end", 1)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    kept = sorted(r.text for r in corpus_pipeline.line_deduplication(spark, docs, "").collect())
    assert len(kept) == 3 and {sentence(21, 30), sentence(22, 30)} < set(kept)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.near_duplicate_removal(spark, docs, "").collect()]
    assert len(kept) == 3 and (1, rows[0][1]) in kept and (5, rows[2][1]) in kept


DOCUMENT = "doc_id long, text string, n_chars long"


def test_copies_leave_no_short_lines(spark):
    body = sentence(12, 30)
    rows = [(1, f"Title\n{body}\nEnd"), (2, f"Title\n{body}\nEnd"), (3, f"Own title\n{body}"), (4, "Title")]
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in rows], DOCUMENT)
    found = {r.doc_id: r.text for r in corpus_pipeline.line_deduplication(spark, docs, "").collect()}
    assert found == {1: rows[0][1], 3: "Own title"}


def test_repeated_rows_stay_once(spark):
    rows = [(1, sentence(13, 30), 1), (1, sentence(13, 30), 1), (2, sentence(14, 30), 1), (3, None, 0), (3, None, 0), (None, "a b", 3), (None, "a b", 3)]
    found = corpus_pipeline.near_duplicate_removal(spark, spark.createDataFrame(rows, DOCUMENT), "").collect()
    assert sorted(map(str, (r.doc_id for r in found))) == ["1", "2", "3", "3", "None", "None"]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


def test_token_ids_equal_the_public_encoder(ranks):
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    public = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=table, special_tokens={})
    own, pick = bpe.ByteBpe(ranks), random.Random(5)
    texts = ["".join(pick.choice("aeiou snrt'l.é中😀\n\t 019THE\x00") for _ in range(pick.randint(0, 150))) for _ in range(2000)]
    for text in [*texts, "a" * 20000, " " * 500, "<|endoftext|>"]:
        assert own.encode(text) == public.encode_ordinary(text)


def test_tokens_decode_to_the_same_bytes(spark, ranks):
    texts = [None, "", "naïve café 😀", "x" * 5000, "\x00 end"]
    encoded = bpe.encode_texts(spark.createDataFrame([(t,) for t in texts], "text string"), ranks)
    for row in bpe.decode_ids(encoded, ranks).collect():
        assert bytes(row.decoded) == (row.text or "").encode()


def test_documents_that_cross_blocks(spark, tmp_path):
    documents = [3, 0, 25, 1, 0, 0, 7]
    ids = np.concatenate([np.r_[np.ones(n), 9] for n in documents]).astype("<u2")
    (tmp_path / "a").write_bytes(ids.tobytes())
    (tmp_path / "b").write_bytes(ids[:-1].tobytes())
    files = spark.createDataFrame([(str(tmp_path / "a"), len(ids)), (str(tmp_path / "b"), len(ids) - 1), ("none", 0)], "path string, n_tokens long")
    found = count_document_tokens(files, separator=9, block_tokens=8).orderBy("path", "document").collect()
    assert [r.n_tokens for r in found] == documents * 2
    assert [r.document for r in found] == [*range(7)] * 2


def test_archives_return_every_page(spark):
    long = "<p>é" * 400
    rows = [(1, "http://a/1", long), (2, "http://a/2", long), (3, None, long), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (6, "u", None), (7, "u", "a\r\n\r\nb")]
    found = sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in archive_round_trip(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())
    expected = []
    for number, _, html in rows:
        raw, shared = (html or "").encode(), html == long and number < 3
        expected.append((number, len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if shared else "response", 3 if shared else None))
    assert found == sorted(expected, key=lambda r: r[0])


def test_page_text(spark):
    page = "<body><header>Site</header><nav>Menu</nav><article><h1>A &amp; B</h1><p>one\n two<p>three<form>f</form><div class='comments'>no</div></article><footer>end</footer>"
    plain = "<body><div>Menu</div><p>{}</p><div>Imprint</div></body>"
    rows = [(1, "http://h/a", page), (2, "http://h/a?x", page), (3, "http://g/1", plain.format("first")), (4, "http://g/2", plain.format("second")), (5, None, None), (6, "x", "")]
    found = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert found[1].text == found[2].text == "A & B\none two\nthree"
    assert found[5].text == found[6].text == ""
    assert {found[3].text, found[4].text} <= {"first", "second", "Menu\nfirst\nImprint", "Menu\nsecond\nImprint"}


def test_copies_of_a_page_keep_their_text(spark):
    article = sentence(6, 40)
    plain = "<body><div>Menu</div><p>{}</p><div>Imprint</div></body>"
    rows = [(1, "http://h/a", plain.format(article)), (2, "http://h/a", plain.format(article)), (3, "http://h/b", plain.format(sentence(7, 40)))]
    rows += [(4, "http://g/a", plain.format(article)), (5, "http://g/a", plain.format(article))]
    rows += [(6, "http://f/a", "<body class='has-sidebar'><p>Top</p><article class='social'><p>Kept</p></article></body>")]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert article in found[1] and found[1] == found[2]
    assert found[4] == found[5] == f"Menu\n{article}\nImprint"
    assert found[6] == "Kept"


def test_longest_common_lines():
    assert shared_lines(list("abcbd"), list("xbcbz")) == {1, 2, 3}
    assert shared_lines([], list("a")) == set()


def test_decoding_needs_little_more_memory_than_the_ids():
    lines = b"\n".join(base64.b64encode(bytes([i]) * 8) + b" %d" % i for i in range(256))
    ids = np.arange(1_000_000) % 256
    decoder = bpe.ByteDecoder(lines)
    tracemalloc.start()
    texts = decoder.decode(ids, np.array([0, 3, 3, len(ids)]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60_000_000  # 8 MB of text, 8 MB for each array of a number per id
    assert [len(t) for t in texts.to_pylist()] == [24, 0, 8 * (len(ids) - 3)]
    assert texts[0].as_py() == bytes(8) + bytes([1]) * 8 + bytes([2]) * 8
