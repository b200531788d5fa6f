"""The text operators against brute-force versions and on odd rows. All texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tradewind.llm import ppm
from tradewind.llm.decontamination import decontaminate
from tradewind.llm.language_id import identify_languages
from tradewind.llm.line_dedup import repeated_lines, without_repeated_lines
from tradewind.llm.mixing import mix_sources
from tradewind.llm.personal_data import find_personal_data
from tradewind.llm.ppm import ORDER, ByteTrie, added_up, score_documents, sequences
from tradewind.llm.quality_rules import quality_rules
from tradewind.llm.similarity_join import near_duplicates
from tradewind.llm.token_files import TOKENIZER_FILE, Encoder, compress, decode_slice, expand, tokenized
from tradewind.llm.toxicity import score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, score double, row long, kept string, size int"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng, n, syllables="ka lo mi ru te sa no vi".split()):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [prose(rng, rng.randint(60, 200)) for _ in range(24)]
    near = base[0].split(" ")
    near[10] = "changed"
    return [
        *base, base[0], " ".join(near), base[1], None, "", " \n\t ", "short text", "Ünïcode ÉCOLE école", "a b c " * 400,
        "\n".join([base[2], "Common line", base[3]]), "x" * 20_000, "1 2 3 4 5 6 7 8 9 10 11 12", "the end",
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "aa" if i % 2 else None, f"s{i % 3}" if i % 5 else None, 0.5, 1, "x", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_mix_takes_each_sources_target(docs, texts):
    rows = by_id(mix_sources(docs, block_docs=16))
    assert {i: r["size"] for i, r in rows.items()} == {i: len(WORDS.findall(t or "")) for i, t in enumerate(texts)}
    assert sum({r["source"]: r["target"] for r in rows.values()}.values()) == pytest.approx(sum(r["size"] for r in rows.values()))
    for source in {r["source"] for r in rows.values()}:
        mine = [r for r in rows.values() if r["source"] == source]
        assert mine[0]["target"] <= 3 * mine[0]["source_size"] + 1e-6
        assert sum(r["taken"] for r in mine) == pytest.approx(mine[0]["target"], rel=0.05)
        assert all(r["taken"] <= 3 * r["size"] for r in mine)
    assert rows == by_id(mix_sources(docs.repartition(5), block_docs=16))


def test_mix_reshares_what_a_full_source_cannot_take(spark):
    rows = [(1, "w", "a"), (2, "w " * 1000, "b"), (3, "w " * 1000, "c")]
    targets = {r["source"]: r["target"] for r in mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert targets == pytest.approx({"a": 3.0, "b": 1998 * 2 / 5, "c": 1998 * 3 / 5})


def test_quality_counts_match_a_plain_count(docs, texts):
    rows = by_id(quality_rules(docs))
    for i, text in enumerate(texts):
        text = text or ""
        words = WORDS.findall(text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"], r["n_symbols"]) == (
            len(words), sum(map(len, words)), len(inside), len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text)))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(inside) > 50 * len(words))


def test_quality_rejects_documents_made_of_shared_lines(spark):
    rng = random.Random(3)
    menu = "\n".join(prose(rng, 30) for _ in range(4))
    rows = [(i, menu + "\n" + prose(rng, 40 * 2 ** (i % 9) + 7 * i), "h") for i in range(60)]
    rows += [(100, menu, "h"), (101, menu, "other")]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not kept[100] and kept[101] and kept[8]


def test_quality_counts_documents_of_one_length_but_not_copies(spark):
    rng = random.Random(7)
    menu, notice = prose(rng, 30), prose(rng, 30)
    pages = [menu + "\n" + prose(rng, 40, ["ka", "lo", "mi"]) for _ in range(20)]
    copy = notice + "\n" + prose(rng, 200)
    rows = [(i, t, "h") for i, t in enumerate([*pages, *[copy] * 20])]
    rows += [(None, menu, "h"), (None, prose(rng, 80), "h")]
    out = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    shared = {r["doc_id"]: r["shared_chars"] for r in out if r["doc_id"] is not None}
    assert all(shared[i] == len(menu) for i in range(20)) and not any(shared[i] for i in range(20, 40))
    assert sorted(r["shared_chars"] for r in out if r["doc_id"] is None) == [0, len(menu)]


def test_contamination_matches_a_plain_search(spark, docs, texts):
    rng = random.Random(9)
    planted = texts[4].upper().split(" ")
    items = [("b", " ".join(planted[5:30])), ("a", ", ".join(planted[20:35])), ("c", prose(rng, 30, ["zu", "xe"])),
             ("d", "The END!"), ("e", None), ("f", "..."), (None, "a b c a b c a b c a b")]
    rows = by_id(decontaminate(docs, spark.createDataFrame(items, "item_id string, text string")))
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for i, text in enumerate(texts):
        words = split.findall(lowered(text))
        hit, found = set(), set()
        for item, passage in items:
            terms = split.findall(lowered(passage))
            width = min(10, len(terms))
            for s in range(len(terms) - width + 1 if terms else 0):
                for p in range(len(words) - width + 1):
                    if words[p:p + width] == terms[s:s + width]:
                        hit.update(range(p, p + width))
                        found.add(item or "")
        r = rows[i]
        assert (r["n_words"], r["n_hit"], r["n_items"]) == (len(words), len(hit), len(found)), i
        assert r["items_sha256"] == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert r["contaminated"] == bool(hit)


def test_near_duplicates_share_a_class(spark, docs):
    rows = by_id(near_duplicates(docs))
    assert rows[0]["class_id"] == rows[24]["class_id"] == rows[25]["class_id"] == 0
    assert rows[26]["class_id"] == 1 and rows[0]["n_links"] == 2 and rows[1]["n_links"] == 1
    assert [i for i, r in rows.items() if r["class_id"] != i] and all(rows[i]["keep"] for i in (0, 1, 2, 27, 28, 29))
    assert rows[27]["class_id"] == 27 and rows[28]["class_id"] == 28


def test_links_of_a_large_group_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("tradewind.llm.similarity_join.BLOCK_TEXTS", 20)
    rng = random.Random(1)
    base = prose(rng, 120).split(" ")
    group = []
    for _ in range(70):
        words = list(base)
        for k in rng.sample(range(120), rng.randint(0, 4)):
            words[k] = f"edit{rng.random()}"
        group.append([re.sub(r"[^0-9a-z]", " ", w) for w in words])
    texts = [" ".join(w) for w in group]
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in (t.split() for t in texts)]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    rows = by_id(near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [rows[i]["n_links"] for i in range(70)] == links


def test_token_files_read_back_every_id(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    rows, start = by_id(tokenized(docs)), 0
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        assert (rows[i]["start"], rows[i]["n_tokens"], rows[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_encoder_agrees_with_the_tokenizer_and_learns_a_word_once():
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    assert [ids.tolist() for ids in encoder.encode(pa.array(["\t"]))] == [encoder.whole("\t").tolist()]
    rng = random.Random(9)
    words = ["alpha", "Beta", "größe", "слово", "x1"]
    marks = ["", ".", ",", ";", "!", "?"]
    plain = ["".join(" " + w + m + "\n" + w for w in words for m in marks)]
    encoder.encode(pa.array(plain))
    known = len(encoder.forms)
    mixed = ["".join(f" {rng.choice(words)}{rng.choice(marks)}\n{rng.choice(words)}" for _ in range(300))]
    encoder.encode(pa.array(mixed))
    assert len(encoder.forms) == known
    # made-up texts of pieces that are hard to cut apart
    pieces = [*words, *marks, *" \n\t\r\0_'\")9-…", "  ", "\n\n", "\u00a0", "\u2028", "'s", "<|endoftext|>", "é", "中", "\u0301", "😀", " the"]
    odd = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(5000)]
    for text, ids in zip([None, *odd], encoder.encode(pa.array([None, *odd]))):
        assert ids.tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_pair_grammar_round_trip():
    rng = np.random.default_rng(2)
    ids = np.concatenate([np.zeros(500, dtype=np.int32), rng.integers(0, 9, 20_000).astype(np.int32), np.tile([5, 6, 7], 3000)])
    block = dict(zip(("symbols", "left", "right", "expansion"), compress(ids)))
    assert len(block["symbols"]) < len(ids) / 2 and (expand(**block) == ids).all()
    assert (decode_slice(block, 333, 21_007) == ids[333:21_007]).all()
    assert (expand(*compress(ids[:3])) == ids[:3]).all()


def test_repeated_runs_go_and_the_first_copy_stays(spark):
    rng = random.Random(4)
    a, b, c, d = (prose(rng, 30) for _ in range(4))
    rows = [(1, "\n".join([a, b, c])), (2, "\n".join([d, a, " ", b, "own"])), (3, a), (4, "\n".join([a, b, c])), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {i: r["removed_lines"] for i, r in by_id(repeated_lines(docs)).items()} == {
        1: [], 2: [1, 3], 3: [], 4: [0, 1, 2], 5: [], 6: []}
    assert by_id(without_repeated_lines(docs))[2]["text"] == "\n".join([d, " ", "own"])


def test_base_scores_and_trie_probabilities(docs, texts):
    rows = by_id(score_documents(docs))
    tokens = {i: WORDS.findall(lowered(t)) + ["\n"] for i, t in enumerate(texts)}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = {}
    for i, words in tokens.items():
        for w in words if not held_out[i] else []:
            counts[w] = counts.get(w, 0) + 1
    n = sum(counts.values())
    for i, words in tokens.items():
        r = rows[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            held_out[i], len(words), sum(w in counts for w in words), n)
        assert r["base_score"] == pytest.approx(sum(np.log10((counts.get(w, 0) + 1) / (n + len(counts) + 1)) for w in words))
        assert r["score"] < 0


def plain_probability(trained, key):
    """Partial matching by plain counting: the longest known context first, without bytes ruled out before."""
    result, excluded = 1.0, set()
    for k in range(ORDER, -1, -1):
        context = key[ORDER - k:ORDER]
        after = {}
        for s in trained:
            if s[ORDER - k:ORDER] == context:
                after[s[ORDER]] = after.get(s[ORDER], 0) + 1
        if not after:
            continue
        whole = sum(n for byte, n in after.items() if byte not in excluded) + len(after)
        if key[ORDER] in after:
            return result * after[key[ORDER]] / whole
        result *= len(after) / whole
        excluded = set(after)
    return result / (256 - len(excluded))


def test_trie_probabilities_equal_plain_counts():
    keys, sizes = sequences([b"banana bandana", b"ban the cab", b"", b"the banana"])
    assert sizes.tolist() == [15, 12, 1, 11] and len(keys) == sizes.sum()
    trained = [int(key).to_bytes(ORDER + 1, "big") for key in keys]
    found, n = added_up(keys, np.ones(len(keys)))
    trie = ByteTrie(found, n, added_up(keys & np.uint64(0xFFFF), np.ones(len(keys))))
    for context in (b"\n" * 5, b"n ban", b"a the", b"xyzan", b"zzzzz"):
        asked = [context + bytes([byte]) for byte in range(256)]
        p = 10 ** trie.log10_p(np.array([int.from_bytes(key, "big") for key in asked], dtype=np.uint64))
        assert p == pytest.approx([plain_probability(trained, key) for key in asked])
        assert p.sum() == pytest.approx(1)


def test_rare_units_are_scored_like_common_ones(docs, monkeypatch):
    usual = by_id(score_documents(docs))
    monkeypatch.setattr(ppm, "COMMON", 200)
    joined = by_id(score_documents(docs))
    for i, row in usual.items():
        assert tuple(joined[i])[:5] == tuple(row)[:5]
        assert tuple(joined[i])[5:] == pytest.approx(tuple(row)[5:])


def test_a_task_passes_each_counted_unit_on_once(monkeypatch):
    monkeypatch.setattr(ppm, "PENDING", 600)
    monkeypatch.setattr(ppm, "CHUNK_BYTES", 50)
    rng = random.Random(4)
    batches = [pd.DataFrame({"text": [prose(rng, 30, ["ka", "lo"]) for _ in range(4)], "held_out": [False, True, False, i > 9]})
               for i in range(12)]
    counted = pd.concat(ppm.count_units(iter(batches)))
    assert counted["unit"].is_unique
    words, spelt = {}, {}
    for text, held_out in pd.concat(batches).itertuples(index=False):
        padded = b"\n" * ORDER + text.encode() + b"\n"
        keys = [padded[i:i + ORDER + 1] for i in range(len(text) + 1)] + [b"\n" * (ORDER + 1)]
        for found, units in ((words, text.split()), (spelt, [int.from_bytes(key, "big") for key in keys])):
            for unit in units:
                c, uses = found.get(unit, (0, 0))
                found[unit] = c + (not held_out), uses + 1
    rows = {unit: (c, uses) for unit, c, uses in counted.itertuples(index=False)}
    assert {unit: n for unit, n in rows.items() if unit >= 0} == spelt
    assert sorted(n for unit, n in rows.items() if unit < 0) == sorted(words.values())


def test_contexts_across_words_predict_better_than_single_words(spark):
    """The phrases are made up; every line is new, but a word's neighbour tells which word follows."""
    rng = random.Random(3)
    pairs = [("red", "apple"), ("old", "house"), ("wet", "stone"), ("big", "cloud")]
    rows = [(i, " ".join(" ".join(rng.choice(pairs)) for _ in range(30))) for i in range(300)]
    scored = [r for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r["held_out"]]
    assert scored and all(r["score"] > 0.75 * r["base_score"] for r in scored)


def test_personal_data_offsets(spark, texts):
    found = ["Ünï a.b@mail.example.com, 10.0.0.256 and 10.0.0.25", "+1 (202) 555-0143 4111 1111 1111 1111 4111111111111112",
             "9" * 100_000, "a." * 50_000 + "@" + "b." * 50_000, None, ""]
    rows = by_id(find_personal_data(spark.createDataFrame(list(enumerate(found)), "doc_id long, text string")))
    assert [rows[0][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [1, 1, 0, 0]
    assert rows[0]["spans"].startswith("email:4:24") and "ip:41:50" in rows[0]["spans"]
    assert rows[0]["base_sha256"] == hashlib.sha256(b"email:4:24,ip:41:50").hexdigest()
    assert rows[4]["spans"] == "" and rows[2]["n_card"] == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(8)
    voices = {"xx": "ka lo mi ru".split(), "yy": "sch ung ver tz".split()}
    rows = [(i, prose(rng, 30, voices[lang]), lang) for i in range(200) for lang in [("xx", "yy")[i % 2]]]
    rows += [(900, None, "xx"), (901, "12 !!", "yy")]
    out = by_id(identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert all(out[i]["lang_pred"] == lang for i, _, lang in rows[:200])
    assert out[900]["lang_pred"] == out[901]["lang_pred"] == "und" and all(0 <= r["score"] <= 1 for r in out.values())


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(6)
    toxic = [i % 5 == 0 for i in range(1500)]
    # "blarg" and "snarf" stand in for insults
    rows = [(i, prose(rng, 40) + (" blarg snarfed" if t else "") + " " + prose(rng, 10)) for i, t in enumerate(toxic)]
    labels = [(i, int(t)) for i, t in enumerate(toxic) if i % 2 == 0]
    out = by_id(score_toxicity(spark.createDataFrame(rows + [(9999, None)], "doc_id long, text string"),
                               spark.createDataFrame(labels, "doc_id long, toxic int")))
    held_out = [i for i in range(1500) if out[i]["held_out"]]
    assert np.mean([out[i]["predicted"] == toxic[i] for i in held_out]) > 0.95 and out[9999]["predicted"] == 0


def test_empty_tables_give_no_rows(spark, empty):
    items = spark.createDataFrame([], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (
        mix_sources(empty), quality_rules(empty), decontaminate(empty, items), near_duplicates(empty), tokenized(empty),
        repeated_lines(empty), score_documents(empty), find_personal_data(empty), identify_languages(empty),
        score_toxicity(empty, labels),
    ):
        assert result.count() == 0


def test_languages_of_short_texts_do_not_depend_on_their_neighbours(spark):
    rng = random.Random(11)
    rows = [(i, prose(rng, 60, ["ta", "zu", "ki"] if i % 2 else ["or", "em", "ul"]), "aa" if i % 2 else "bb") for i in range(200)]
    short = ["tz", "x", "o", "em", "tz", "ör", prose(rng, 5, ["zu", "ki"]), "tz"]
    docs = spark.createDataFrame(rows + [(1000 + i, t, None) for i, t in enumerate(short)], "doc_id long, text string, lang string")
    together = {r["doc_id"]: tuple(r)[2:] for r in identify_languages(docs.coalesce(1)).collect()}
    apart = {r["doc_id"]: tuple(r)[2:] for r in identify_languages(docs.repartition(16)).collect()}
    for i in together:
        assert together[i][0] == apart[i][0] and together[i][1] == pytest.approx(apart[i][1], abs=1e-6)
    assert together[1000] == together[1004] == together[1007]
    lone = spark.createDataFrame([(1, "x", "aa"), (4, "x", "aa")], "doc_id long, text string, lang string")
    assert {r["lang_pred"] for r in identify_languages(lone).collect()} <= {"aa", "und"}


def test_repeated_words_of_a_very_long_text(spark):
    text = " ".join(f"w{i}" for i in range(300_000)) + " one two three one two three"
    found = quality_rules(spark.createDataFrame([(1, text, None), (2, text, "")], "doc_id long, text string, source string")).collect()
    assert [r["n_repeat_words"] for r in found] == [6, 6]


def lines_to_remove(texts, min_words):
    """For each text the lines inside a run of ``min_words`` words that occurs at an earlier place."""
    lines = [[(i, t.strip()) for i, t in enumerate((text or "").split("\n")) if t.strip()] for text in texts]
    seen, removed = set(), [set() for _ in texts]
    for d, mine in enumerate(lines):
        for start in range(len(mine)):
            for end in range(start + 1, len(mine) + 1):
                run = tuple(t for _, t in mine[start:end])
                if sum(len(t.split()) for t in run) >= min_words and run in seen:
                    removed[d].update(i for i, _ in mine[start:end])
        for start in range(len(mine)):
            for end in range(start + 1, len(mine) + 1):
                # a run may only repeat one that starts earlier, also in its own text
                seen.add(tuple(t for _, t in mine[start:end]))
    return [sorted(r) for r in removed]


def test_repeated_lines_match_a_plain_search(spark):
    rng = random.Random(21)
    pool = [" ".join(f"{chr(97 + i)}{k}" for k in range(rng.randint(1, 9))) for i in range(14)]
    texts = []
    for d in range(40):
        text = rng.sample(pool, rng.randint(1, 9))
        if d > 5 and rng.random() < 0.6:
            source = texts[rng.randrange(d)].split("\n")
            at = rng.randrange(len(source))
            text[1:1] = [line for line in source[at:at + 6] if line not in text]
        texts.append("\n".join(text))
    found = by_id(repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), min_words=12))
    assert [found[i]["removed_lines"] for i in range(len(texts))] == lines_to_remove(texts, 12)


def test_lines_of_different_documents_are_no_passage(spark):
    long, short = prose(random.Random(1), 40), prose(random.Random(2), 10)
    docs = spark.createDataFrame([(1, long), (2, short), (3, f"{long}\n{short}"), (4, f"{long}\n{short}")], "doc_id long, text string")
    assert {i: r["n_removed"] for i, r in by_id(repeated_lines(docs)).items()} == {1: 0, 2: 0, 3: 0, 4: 2}


def test_near_passages_survive_a_change_of_their_rarest_words(spark):
    words = [f"term{i}" for i in range(10)]
    edited = [" ".join("other" if i in gone else w for i, w in enumerate(words)) for gone in ((), (0,), (0, 9), (3, 4), (1, 2, 3))]
    common = [" ".join(words[1:9])] * 3  # makes the outer words the rarest
    docs = spark.createDataFrame(list(enumerate([*edited, *common])), "doc_id long, text string")
    items = spark.createDataFrame([("a", " ".join(words))], "item_id string, text string")
    rows = by_id(decontaminate(docs, items))
    assert [(rows[i]["contaminated"], rows[i]["n_near_items"]) for i in range(5)] == [(True, 0), (False, 1), (False, 1), (False, 1), (False, 0)]


def test_cues_and_spelled_out_addresses_add_spans(spark):
    # made-up numbers and addresses
    texts = [f"note {i} my phone: (202) 555-01{i:02d} thanks" if i % 2 else f"mail to bob{i} at example dot com today" for i in range(60)]
    texts += ["we met at noon dot by dot", "in 1984 1985 1986 1987 they call it a day", None]
    rows = by_id(find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i in range(60):
        kind, span = ("phone", f"(202) 555-01{i:02d}") if i % 2 else ("email", f"bob{i} at example dot com")
        start = texts[i].index(span)
        assert rows[i]["spans"] == f"{kind}:{start}:{start + len(span)}" and rows[i][f"n_{kind}"] == 0
    assert rows[60]["spans"] == rows[61]["spans"] == rows[62]["spans"] == ""


def test_long_unseen_words_cost_by_their_length(spark):
    """The words are made up; none of them occurs in the documents that the model learns from."""
    held_out = [i for i in range(100) if zlib.crc32(str(i).encode()) % 7 == 2][:3]
    known = [(i, "some plain words") for i in range(100) if zlib.crc32(str(i).encode()) % 7 != 2]
    rows = by_id(score_documents(spark.createDataFrame(
        known + [(i, "qx" * n) for i, n in zip(held_out, (500, 1000, 2000))], "doc_id long, text string")))
    short, middle, long = (rows[i]["score"] for i in held_out)
    assert short < -500 and abs((long - middle) - 2 * (middle - short)) < 1e-6 * abs(long)
